"""Column expressions shared by the load, the checks and the analyses."""

from marketstar.functions.money import (
    AMOUNT,
    CENTS,
    MONEY,
    amount,
    mean_half_up,
    ratio_half_up,
    round_cents,
    uplift_low_price,
)
from marketstar.functions.text import is_missing_text, normalise_place
from marketstar.functions.time import parse_purchase_instant, purchase_date, utc_date

__all__ = [
    "AMOUNT",
    "CENTS",
    "MONEY",
    "amount",
    "is_missing_text",
    "mean_half_up",
    "normalise_place",
    "parse_purchase_instant",
    "purchase_date",
    "ratio_half_up",
    "round_cents",
    "uplift_low_price",
    "utc_date",
]
