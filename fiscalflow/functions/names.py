"""Company-name forms: archive folder names and the fuzzy-matching form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that cannot appear in a folder name; each becomes "_".
RESERVED_FOLDER_CHARS = '<>:"/\\|?*'

# Accented capitals and their ASCII letters, for folding upper-cased names.
ACCENTED_UPPER = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
ASCII_UPPER = "AAAAAACEEEEIIIINOOOOOUUUUY"

# Legal-form words dropped from names before matching.
LEGAL_FORM_WORDS = ["LTDA", "EIRELI", "ME", "S/A", "SA"]


def folder_name(col: Column) -> Column:
    """Archive folder for a company display name.

    Reserved characters become ``_``, surrounding white space is trimmed and
    trailing dots and spaces are removed. Case and accents are kept.
    """
    replaced = F.translate(col, RESERVED_FOLDER_CHARS, "_" * len(RESERVED_FOLDER_CHARS))
    trimmed = F.regexp_replace(replaced, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"[. ]+$", "")


def match_name(col: Column) -> Column:
    """Normalised name for fuzzy matching.

    In order: upper case, fold accents to ASCII, drop a leading
    digits-and-underscore prefix, remove whole legal-form words (``_`` is a
    word character, so ``ALFA_LTDA`` keeps its suffix), turn other symbols
    into spaces and collapse spaces.
    """
    up = F.translate(F.upper(col), ACCENTED_UPPER, ASCII_UPPER)
    no_prefix = F.regexp_replace(up, r"^[0-9]+_", "")
    words = "|".join(w.replace("/", "\\/") for w in LEGAL_FORM_WORDS)
    no_forms = F.regexp_replace(no_prefix, rf"\b(?:{words})\b", " ")
    spaced = F.regexp_replace(no_forms, r"[^A-Z0-9]+", " ")
    return F.regexp_replace(spaced, r"^ +| +$", "")
