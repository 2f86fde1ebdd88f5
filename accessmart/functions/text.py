"""Normalization of headers, labels and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind avoids repeatedly rescanning long runs of interior whitespace.
_OUTER_WHITE_SPACE = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"

# Words separated by single spaces, the only input that `initcap` handles correctly.
_PLAIN_WORDS = r"\A\p{L}++(?: \p{L}++){0,9}+[0-9]*+\z"

# Portuguese accented capitals, their unaccented equivalents, and the matching combining marks.
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"
_COMBINING_MARKS = (
    "\N{COMBINING ACUTE ACCENT}\N{COMBINING GRAVE ACCENT}\N{COMBINING CIRCUMFLEX ACCENT}"
    "\N{COMBINING TILDE}\N{COMBINING DIAERESIS}\N{COMBINING CEDILLA}"
)


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def normalize_header(name: Column) -> Column:
    """Strip and snake-case a header, keeping accents: ` Código IBGE ` becomes `código_ibge`."""
    return F.replace(F.lower(strip(name)), F.lit(" "), F.lit("_"))


def trim_title_case(label: Column) -> Column:
    """Strip the label and title-case each run of letters, so that `WI-FI` becomes `Wi-Fi`."""
    tokens = F.regexp_extract_all(strip(label), F.lit(r"\p{L}+|\P{L}+"), 0)
    title_cased = F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")
    return F.when(label.rlike(_PLAIN_WORDS), F.initcap(label)).otherwise(title_cased)


def upper_name(name: Column) -> Column:
    """Trim and uppercase the name, returning null if the result is empty."""
    return F.when(F.trim(name) != "", F.upper(F.trim(name)))


def fold_accents(name: Column) -> Column:
    """Trim and uppercase the name, and remove both composed and decomposed accents."""
    return F.translate(F.upper(F.trim(name)), _ACCENTED + _COMBINING_MARKS, _UNACCENTED)
