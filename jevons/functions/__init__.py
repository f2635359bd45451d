"""Column expressions shared by the jobs."""

from jevons.functions.columns import is_positive_number, parse_date, parse_price, round4, unix_day

__all__ = ["is_positive_number", "parse_date", "parse_price", "round4", "unix_day"]
