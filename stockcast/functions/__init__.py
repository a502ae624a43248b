"""Column expressions shared by the jobs."""

from stockcast.functions.numeric import (
    gated,
    parse_iso_date,
    parse_number,
    round_even,
    safe_divide,
)
