"""Text normalisation for places typed by buyers and sellers.

Cities and states arrive as typed: mixed case, padded with spaces, sometimes
with tabs, doubled inner spaces or decomposed accents.  The warehouse folds
only what is safe to fold: outer U+0020 spaces are trimmed and the 26 ASCII
capitals are lower-cased.  Everything else (tabs, inner spaces, accented and
decomposed letters) is kept, so two spellings that differ there stay two
places.  ``F.lower`` would also fold non-ASCII capitals, hence ``translate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII capitals and their lower-case counterparts, in alphabet order.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def normalise_place(col: Column | str) -> Column:
    """Trim outer spaces (U+0020 only) and lower-case A-Z; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.trim(c), ASCII_UPPER, ASCII_LOWER)


def is_missing_text(col: Column | str) -> Column:
    """True when a normalised text value is NULL or empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def fold_unicode_place(col: Column | str) -> Column:
    """Optional stronger folding: trim spaces and lower-case every letter.

    Not used by the load; offered for analysts who want ``SÃO`` and ``são``
    to meet.  Accents are still never stripped.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
