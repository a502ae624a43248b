"""Role binding, CSV uploads and the dataset store."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from stockcast.sources import datasets as ds
from stockcast.sources.csv import UnsupportedUploadError, read_sales_csv
from stockcast.sources.roles import MissingRoleError, detect_roles, normalize_columns
from stockcast.sources.workbooks import read_sales_workbooks


def test_exact_names_win_then_substrings_in_priority_order():
    cols = [" Sale_Date ", "Shop_ID", "product", "SKU", "Units_Sold", "day"]
    roles = detect_roles(cols)
    assert roles == {"date": " Sale_Date ", "store": "Shop_ID", "item": "SKU", "sales": "Units_Sold"}


def test_a_column_serves_one_role():
    # "store_item" is bound to the item role, so no column is left for the store
    with pytest.raises(MissingRoleError, match="store"):
        detect_roles(["store_item", "the_date", "qty"], {"item": "store_item"})
    roles = detect_roles(["store_item", "item_code", "the_date", "qty"])
    assert roles["store"] == "store_item" and roles["item"] == "item_code"


def test_missing_role_names_it():
    with pytest.raises(MissingRoleError, match="sales"):
        detect_roles(["date", "store_id", "item_id", "price"])


def test_csv_upload_is_text_and_rejects_other_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "upload.csv")
    with open(path, "w") as fh:
        # made-up rows for the test, with padded headers and a token in sales
        fh.write(" Date ,Store,Item,Qty\n2021-01-01,1,7, 12 \n2021-01-02,1,7,NA\n")
    df = normalize_columns(read_sales_csv(spark, path))
    assert df.columns == ["date", "store_id", "item_id", "sales"]
    assert dict(df.dtypes) == {"date": "string", "store_id": "string", "item_id": "string", "sales": "string"}
    assert df.count() == 2
    with pytest.raises(UnsupportedUploadError):
        read_sales_csv(spark, os.path.join(folder, "upload.pdf"))
    empty = os.path.join(folder, "empty.csv")
    with open(empty, "w") as fh:
        fh.write("date,store,item,sales\n")
    with pytest.raises(UnsupportedUploadError):
        read_sales_csv(spark, empty)


def test_store_versions_and_pruned_reads(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(small_dir, "sales_raw.parquet"))
    first = ds.ingest(spark, raw, root, 1, "sales_raw").first()
    again = ds.ingest(spark, raw, root, 1, "sales_raw").first()
    assert (first.raw_rows, first.cleaned_rows, first.flagged_rows, first.quality_score) == (
        again.raw_rows, again.cleaned_rows, again.flagged_rows, again.quality_score)
    assert first.cleaned_rows <= first.raw_rows
    versions = ds.dataset_versions(spark, root).collect()
    assert [v.dataset_id for v in versions] == [1]
    loaded = ds.load_dataset_version(spark, root, 1)
    assert loaded.count() == first.cleaned_rows
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert f"version={again.version}" in plan or "PartitionFilters" in plan
    assert ds.load_dataset_version(spark, root, 99).count() == 0
    with pytest.raises(ds.EmptyUploadError):
        ds.ingest(spark, raw.where(F.lit(False)), root, 3, "empty")
    assert [v.dataset_id for v in ds.dataset_versions(spark, root).collect()] == [1]


def test_plan_history_appends_whole_runs(spark, small_dir):
    from stockcast.operators import plan_history as ph
    from stockcast.plans import store_jobs as sj

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sj.plan_and_record(spark, small_dir, root, 1)
    n = first.count()
    before = ph.read_history(spark, os.path.join(root, "plan_history")).toPandas()
    sj.plan_and_record(spark, small_dir, root, 1)
    after = ph.read_history(spark, os.path.join(root, "plan_history")).toPandas()
    assert len(before) == n and len(after) == 2 * n
    assert after.groupby(["store_id", "item_id"]).size().eq(2).all()
    assert after["generated_at"].nunique() == 2
    cols = [c for c in ph.HISTORY_COLUMNS if c != "generated_at"]
    key = ["store_id", "item_id"]
    runs = [g[cols].sort_values(key).reset_index(drop=True) for _, g in after.groupby("generated_at")]
    assert runs[0].equals(runs[1])
    kept = after.merge(before, on=list(before.columns), how="inner")
    assert len(kept) == len(before)


def test_run_metrics_export_is_one_header_csv(spark, small_dir):
    import glob

    from stockcast.operators import runs as rn
    from stockcast.sources.tables import read_table

    export = rn.run_metrics_export(read_table(spark, small_dir, "model_runs"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "metrics")
    rn.write_run_metrics_csv(export, out)
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",") == export.columns
    assert len(lines) - 1 == export.count()


def test_quarantine_and_profile_read_back(spark, odd_dir):
    from stockcast.operators import clean as cl
    from stockcast.operators import profile as pr

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert ds.load_flagged_rows(spark, root, 1).count() == 0 and ds.load_profile(spark, root, 1).count() == 0
    raw = spark.read.parquet(os.path.join(odd_dir, "sales_raw.parquet"))
    version = ds.ingest(spark, raw, root, 1, "sales_raw").first()
    flagged = ds.load_flagged_rows(spark, root, 1)
    assert flagged.columns == ["dataset_id", *raw.columns, "issue"]
    expected = cl.flagged_rows(cl.tag_issues(raw), raw.columns)
    assert flagged.count() == version.flagged_rows == expected.count()
    assert flagged.drop("dataset_id").exceptAll(expected).count() == 0
    unknown = ds.load_flagged_rows(spark, root, 99)
    assert unknown.columns == flagged.columns and unknown.count() == 0

    loaded = ds.load_profile(spark, root, 1)
    row, sales = loaded.first(), pr.sales_profile(raw).first()
    assert (row.total_records, row.quality_score) == (raw.count(), version.quality_score)
    assert [c.column_name for c in row.column_profiles] == raw.columns
    assert (row.negative_sales, row.zero_sales_percentage) == (sales.negative_sales, sales.zero_sales_percentage)
    assert row.outliers == pr.iqr_outlier_count(raw).first().outliers
    assert [s.step_no for s in row.transformation_log] == [1, 2, 3, 4, 5, 6]
    assert loaded.columns == ds.load_profile(spark, root, 99).columns


def test_csv_files_keep_every_text_whatever_their_columns(spark, tmp_path):
    # Texts made up for the test: quotes, commas, line breaks, spaces and empty text against no text.
    texts = ['say "hi", then\r\nleave', " padded ", "", None, "NA", 'a,"b"', "größe\n\n😀", "\\", '"', "null"]
    quote = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    for name, header in {"a b.csv": ["id", "note", "day"], "b.csv": ["note", "day", "id"], "c.csv": ["note", "id"]}.items():
        rows = [{"id": str(i), "note": quote(t), "day": "x"} for i, t in enumerate(texts)]
        (tmp_path / name).write_text("\n".join(",".join(r[c] for c in header) for r in [dict(zip(header, header)), *rows]) + "\n", newline="")
    got = read_sales_csv(spark, str(tmp_path), multi_line=True, types={"id": "int"}, file_column="file").collect()
    assert {(r.file, r.id, r.note, r.day) for r in got} == {
        (f, i, t, None if f == "c.csv" else "x") for f in ("a b.csv", "b.csv", "c.csv") for i, t in enumerate(texts)
    }
    assert len(got) == 30


@pytest.mark.parametrize("record", ["1", "1,2,3"])
def test_csv_records_of_another_length_fail_the_job(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"id,note\n1,a\n{record}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_sales_csv(spark, str(tmp_path), multi_line=True).select("id").collect()


def _write_workbook(path, rows):
    """A workbook with one sheet; texts become inline strings, numbers stay numbers, None leaves no cell."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    links = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def cell(column, row, value):
        if isinstance(value, str):
            return f'<c r="{"ABCD"[column]}{row}" t="inlineStr"><is><t>{value}</t></is></c>'
        return "" if value is None else f'<c r="{"ABCD"[column]}{row}"><v>{value}</v></c>'

    body = "".join(f'<row r="{i}">{"".join(cell(c, i, v) for c, v in enumerate(row))}</row>' for i, row in enumerate(rows, 1))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{links}"><sheets><sheet name="S" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')


def test_workbooks_of_one_delivery_lie_in_several_folders(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up rows for the test; the second workbook orders its columns differently
    _write_workbook(f"{folder}/1/may.csv.xlsx", [["date", "store_id", "item_id", "sales"], ["2021-05-01", 1, 7, "12"], ["2021-05-02", 1, 7, None]])
    _write_workbook(f"{folder}/2/may.csv.xlsx", [["sales", "item_id", "date", "store_id"], [" 3 ", 8, "2021-05-01", 2.0]])
    _write_workbook(f"{folder}/june.csv.xlsx", [["date", "store_id", "item_id", "sales"]])
    got = sorted(map(tuple, read_sales_workbooks(spark, folder).collect()))
    assert got == [
        ("2021-05-01", "1", "7", "12", "may.csv"), ("2021-05-01", "2", "8", " 3 ", "may.csv"), ("2021-05-02", "1", "7", None, "may.csv"),
    ]
