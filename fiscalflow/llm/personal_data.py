"""Finds personal data in texts with built-in SQL functions only.

Regular expressions propose spans, checksums and value rules confirm them,
and words shortly before a span raise its score. Spans of the basic kinds
(email, ip, card, phone) are kept whatever their score; the further kinds
need ``MIN_SCORE``.

The patterns use possessive repeats (``++``): they match what the plain
greedy repeats would, but neither recurse nor backtrack on very long runs.
``\\G|(?<!...)`` starts a match at the head of a run of characters only, or
where the last match ended, so that long runs aren't scanned again from each
of their characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK, _OTHER = "\ue000", "\ue001"  # neither is in any pattern's characters
_BEFORE = 40  # characters before a span that are searched for context words
MIN_SCORE = 0.7
_BLOCK = 128  # parts of a text that are gone through at once; an even number


@dataclass(frozen=True)
class Kind:
    """``needs``: plain text or pattern without which the kind can't occur."""

    name: str
    needs: str
    pattern: str
    score: float
    context: str
    basic: bool = True


KINDS = (
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8, "mail|contact|correo|courriel",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", 0.5, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9]", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|tarjeta|carte|karte"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|mobile|fax|tel"),
    Kind(
        "iban", "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        0.8, "iban|account|konto|cuenta|compte", basic=False,
    ),
    Kind(
        "national_id", "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])",
        0.4, r"\bssn\b|social security", basic=False,
    ),
)

_SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,score:double>>"


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(
        _characters(F.reverse(digits)),
        lambda c, i: c.cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (c.cast("int") > 4), 9).otherwise(0),
    )
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international account number has remainder 1 modulo 97."""
    moved = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(
        _characters(moved), F.lit(0), lambda a, c: (a * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97
    )
    return rest == 1


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return ~found.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        compact = F.regexp_replace(found, " ", "")
        return F.when(F.length(compact).between(15, 34), mod97_valid(compact)).otherwise(False)
    return F.lit(True)


def _spans(text: Column, no: int, kind: Kind) -> Column:
    """Confirmed spans of one kind, from the text's parts: between matches and within, in turn.

    The parts are gone through in blocks, each with its place in the text and
    the characters before it, because a step copies all that was gathered so far.
    """
    parts = F.split(F.regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}"), _MARK)

    def step(a: Column, part: Column) -> Column:
        near = F.lower(a.before).rlike(kind.context)
        score = F.least(F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0), F.lit(1.0))
        wanted = a.inside & _confirmed(kind.name, part)
        if not kind.basic:
            wanted = wanted & (score >= MIN_SCORE)
        end = a["at"] + F.length(part)
        span = F.struct(a["at"].alias("start"), F.lit(no).alias("kind_no"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        return F.struct(
            end.alias("at"), (~a.inside).alias("inside"),
            F.right(F.concat(a.before, F.right(part, F.lit(_BEFORE))), F.lit(_BEFORE)).alias("before"),
            F.when(wanted, F.concat(a.spans, F.array(span).cast(_SPAN))).otherwise(a.spans).alias("spans"),
        )

    def within(parts: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _BLOCK).cast("int"))
        sizes = F.transform(blocks, lambda b: F.aggregate(F.slice(parts, b * _BLOCK + 1, _BLOCK), F.lit(0), lambda a, p: a + F.length(p)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))

        def spans(block: Column, at: Column) -> Column:
            # Every other part is a match of a character or more.
            before = F.slice(parts, F.greatest(block * _BLOCK - 2 * _BEFORE, F.lit(0)) + 1, F.least(block * _BLOCK, F.lit(2 * _BEFORE)))
            first = F.struct(
                at.alias("at"), F.lit(False).alias("inside"), F.right(F.array_join(before, ""), F.lit(_BEFORE)).alias("before"),
                F.array().cast(_SPAN).alias("spans"),
            )
            return F.aggregate(F.slice(parts, block * _BLOCK + 1, _BLOCK), first, step, lambda a: a.spans)

        placed = F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda b, at: F.struct(b.alias("b"), at.alias("at")))
        return F.flatten(F.transform(placed, lambda x: spans(x.b, x["at"])))

    # As the only element of an array, the parts are worked out once.
    found = F.get(F.transform(F.array(parts), within), F.lit(0))
    present = text.contains(kind.needs) if kind.needs == "@" else text.rlike(kind.needs)
    return F.when(present, found).otherwise(F.array().cast(_SPAN))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and ``spans``, all personal data of its whole text.

    ``spans`` is an array of (start, kind_no, end, kind, score) in the order
    of start, then kind; positions count code points, the end is exclusive.
    Matches of one kind don't overlap; those of different kinds may. A null
    or empty text has no spans. Ids are only passed through, so they may be
    null or repeated. Other columns, whatever their names, aren't read.
    """
    rows = docs.select(
        F.col(id_col), F.translate(F.coalesce(F.col(text_col), F.lit("")), _MARK, _OTHER).alias("_text")
    )
    every = F.concat(*(_spans(F.col("_text"), no, kind) for no, kind in enumerate(KINDS)))
    return rows.select(id_col, F.array_sort(every).alias("spans"))
