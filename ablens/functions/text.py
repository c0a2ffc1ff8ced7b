"""Label formatting and free-text normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    reflect,
    regexp_replace,
    trim,
    upper,
    when,
)

EN_DASH = "–"


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def range_label(start: Column, span: int) -> Column:
    """Format ``start`` to ``start + span`` as a label such as ``100–199``; empty if ``start`` is null."""
    return concat_ws(EN_DASH, start.cast("string"), (start + span).cast("string"))


def is_not_blank(text: Column) -> Column:
    """Check whether a string contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def normalize_text(text: Column) -> Column:
    """Strip accents, trim and collapse whitespace, and convert to upper case. Empty results become null.

    Spark has no function for Unicode normalisation, so that step calls its bundled ICU library.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    unaccented = regexp_replace(when(text.isNotNull(), decomposed), r"\p{M}+", "")
    trimmed = trim(regexp_replace(unaccented, r"(?U)\s+", " "))
    return nullif(upper(trimmed), lit(""))
