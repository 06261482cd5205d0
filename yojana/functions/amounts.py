"""Rupee amounts written inside free-text benefit descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rupee amount: currency mark, number with optional Indian or western digit grouping, an optional
# magnitude word, and an optional monthly marker. The first match in the text is used.
AMOUNT_PATTERN = (
    r"(?i)(?:₹|\brs\.?|\binr)\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)"
    r"(?:\s*(lakhs?|lacs?|crores?|cr|l|k)\b)?(\s*(?:per month|/month|monthly))?"
)

# Multiplier for each magnitude word (thousand, lakh = 10^5, crore = 10^7).
MAGNITUDE = {
    "k": 1_000,
    "l": 100_000, "lakh": 100_000, "lakhs": 100_000, "lac": 100_000, "lacs": 100_000,
    "cr": 10_000_000, "crore": 10_000_000, "crores": 10_000_000,
}


def annual_amount(text, pattern: str = AMOUNT_PATTERN) -> Column:
    """Yearly rupee amount of the first money mention in ``text`` as DECIMAL(18,2); null if none.

    Commas are removed from the number, the magnitude word multiplies it, and a monthly marker
    multiplies it by 12. Loans, cover and one-off grants count once at face value.
    """
    t = F.col(text) if isinstance(text, str) else text
    number = F.regexp_replace(F.regexp_extract(t, pattern, 1), ",", "")
    unit = F.lower(F.regexp_extract(t, pattern, 2))
    monthly = F.regexp_extract(t, pattern, 3) != ""
    multiplier = F.lit(1)
    for word, factor in MAGNITUDE.items():
        multiplier = F.when(unit == word, F.lit(factor)).otherwise(multiplier)
    value = F.try_multiply(F.try_multiply(number.try_cast("decimal(38,6)"), multiplier.cast("decimal(12,0)")),
                           F.when(monthly, F.lit(12)).otherwise(F.lit(1)).cast("decimal(3,0)"))
    return F.when(F.coalesce(t.rlike(pattern), F.lit(False)), value.try_cast("decimal(18,2)"))
