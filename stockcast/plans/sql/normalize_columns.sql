SELECT transaction_date AS date, location_id AS store_id, product AS item_id, units_sold AS sales, region FROM pos_export
