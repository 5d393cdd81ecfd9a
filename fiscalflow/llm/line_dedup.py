"""Removes lines that follow a template found in many documents.

Lines are parsed as log lines are: through a tree of fixed depth whose levels
are the number of tokens and the leading tokens, with tokens that hold digits
taken as variable. The tokens of a line that most lines of its leaf share at
their places are its core, as many as a template needs. Among the lines with
the same core, another token is fixed if a good share of them have it, however
many they are, and variable otherwise. Core and fixed tokens are the line's
template. The first document with a template keeps its lines; later ones lose
them, long lines only after all their tokens were compared with the kept line's.
All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.operators.documents import fence
from fiscalflow.session import store

_SPACE = r"[\x20\x09-\x0D]+"
#: Tokens by which templates are found: all, or as many at even distances in a longer line.
PLACES = 16
#: Share of the lines with the same core from which on a further token is fixed.
FIXED_SHARE = 0.1


def _token(tokens: Column, place: Column) -> Column:
    """Hash of the token at a place (from 0); those with digits are all alike."""
    token = F.get(tokens, place)
    return F.when(token.rlike("[0-9]"), F.lit(0)).otherwise(F.hash(token))


def _tokens(line: Column) -> Column:
    return F.array_remove(F.split(line, _SPACE), "")


def _document(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("text_hash"))


def _parsed_lines(
    docs: DataFrame, id_col: str, text_col: str, depth: int, similarity: float, min_tokens: int
) -> DataFrame:
    """``doc``, ``line_no``, ``leaf``, ``form`` and ``tokens`` (hashes at up to PLACES places) of each line.

    Lines of one form are alike at all places. A line too short or with too
    many numbers for a template has no leaf and no tokens. Its form is its exact
    text, and so is that of a line of which only some places are compared.
    """
    lines = docs.select(_document(id_col, text_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    # Without the fence the filter below would split every line again.
    lines = fence(lines.select("doc", "line_no", _tokens(F.col("line")).alias("t"))).select("*", F.size("t").alias("n"))
    lines = lines.filter((F.col("n") >= min_tokens) | F.exists("t", lambda t: t.rlike(r"\p{L}")))
    step = (F.col("n") - 1) / F.lit(PLACES - 1)
    places = F.when(F.col("n") <= PLACES, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(
        F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda i: F.round(i * step).cast("int"))
    )
    leading = F.transform(F.sequence(F.lit(0), F.lit(depth - 1)), lambda i: _token(F.col("t"), i))
    lines = lines.select(
        "doc", "line_no", "t", "n", F.xxhash64("n", leading).alias("leaf"),
        F.transform(places, lambda i: _token(F.col("t"), i)).alias("tokens"),
    )
    worded = (F.col("n") >= min_tokens) & (F.size(F.filter("tokens", lambda t: t != 0)) >= similarity * F.size("tokens"))
    return lines.select(
        "doc", "line_no", F.when(worded, F.col("leaf")).alias("leaf"),
        F.when(worded & (F.col("n") <= PLACES), F.xxhash64("leaf", "tokens")).otherwise(F.xxhash64("t")).alias("form"),
        F.when(worded, F.col("tokens")).alias("tokens"),
    )


def recurring_lines(
    docs: DataFrame, id_col: str, text_col: str, min_docs: int, depth: int, similarity: float, min_tokens: int
) -> DataFrame:
    """``doc`` and ``line_no`` of every line to remove, and ``words`` of the line kept for a long one.

    ``words`` are hashes of all tokens; null where the template compares them all.
    """
    lines = store(_parsed_lines(docs, id_col, text_col, depth, similarity, min_tokens), "lines")
    # A document counts once for each form.
    forms = store(
        lines.groupBy("leaf", "form", "doc").agg(F.first("tokens").alias("tokens"), F.min("line_no").alias("line_no"))
        .groupBy("leaf", "form").agg(F.count("*").alias("docs"), F.min(F.struct("doc", "line_no")).alias("first"), F.first("tokens").alias("tokens")),
        "line-forms",
    )
    # A leaf needs several forms to have variable tokens, and enough documents for a template.
    mixed = forms.filter("leaf is not null").groupBy("leaf").agg(F.count("*").alias("forms"), F.sum("docs").alias("all")).filter(
        (F.col("forms") > 1) & (F.col("all") >= min_docs)
    )
    need = F.ceil(similarity * F.size("tokens")).cast("int")  # numbers are never fixed
    spread = forms.join(mixed.select("leaf"), "leaf").select(
        "leaf", "form", need.alias("need"), "docs", F.posexplode("tokens").alias("place", "token")
    ).filter("token != 0")
    # A token of fewer documents can't be part of a recurring template.
    common = spread.groupBy("leaf", "place", "token").agg(F.sum("docs").alias("support")).filter(F.col("support") >= min_docs)
    ranked = (
        spread.join(common, ["leaf", "place", "token"])
        .groupBy("leaf", "form", "need")  # at most PLACES rows each
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("support")).alias("rank"), "place", "token"))).alias("shared"))
        .filter(F.size("shared") >= F.col("need"))
        .select(
            "form", F.xxhash64("leaf", F.slice("shared", F.lit(1), F.col("need"))).alias("core"),
            F.slice("shared", F.col("need") + 1, F.lit(PLACES)).alias("others"),
        )
    )
    cored = store(forms.select("form", "docs", "first", (F.size("tokens") == PLACES).alias("long")).join(ranked, "form", "left"), "line-cores")
    cores = cored.filter("core is not null").groupBy("core").agg(F.sum("docs").alias("in_docs")).filter(F.col("in_docs") >= min_docs)
    fixed = (
        cored.select("core", "docs", F.explode("others").alias("other"))
        .groupBy("core", "other").agg(F.sum("docs").alias("support")).filter(F.col("support") >= min_docs)
        .join(cores, "core").filter(F.col("support") >= FIXED_SHARE * F.col("in_docs"))
        .groupBy("core").agg(F.collect_list("other").alias("fixed"))  # at most PLACES / FIXED_SHARE
    )
    exact = cored.filter("core is null").select("form", "docs", "first", "long", "core", F.col("form").alias("template"))
    named = cored.join(cores.join(fixed, "core", "left").select("core", "fixed"), "core").select(
        "form", "docs", "first", "long", "core", F.xxhash64("core", F.array_intersect("others", "fixed")).alias("template")
    )
    named = store(named.union(exact), "line-templates")
    # What is too rare for a template of its own belongs to that of its core, which does recur.
    templates = named.groupBy("template", "core").agg(F.sum("docs").alias("in_docs"), F.min("first").alias("first"), F.max("long").alias("long")).select(
        "template", "first", "long", F.when(F.col("in_docs") >= min_docs, F.col("template")).otherwise(F.col("core")).alias("group")
    ).filter("group is not null")
    keepers = store(
        templates.groupBy("group").agg(F.min("first").alias("keeper"), F.max("long").alias("long")), "kept-lines"
    )
    long = keepers.filter("long").select("group", F.col("keeper.line_no").alias("at"), F.xxhash64("keeper.doc").alias("_doc"))
    texts = docs.select(F.xxhash64(_document(id_col, text_col)).alias("_row"), F.col(text_col).alias("text"))
    line = F.get(F.split("text", "\n"), F.col("at"))
    words = texts.join(long, F.col("_row") == F.col("_doc")).select("group", F.transform(_tokens(line), lambda t: F.hash(t)).alias("words"))
    keepers = keepers.join(words.groupBy("group").agg(F.first("words").alias("words")), "group", "left")
    gone = named.join(templates.select("template", "group").join(keepers, "group"), "template").select(
        "form", F.col("keeper.doc").alias("keeper"), "words"
    )
    # Long lines of one form are equal, whatever line their template keeps.
    equal = cored.filter(F.col("long") & (F.col("docs") >= min_docs)).select(
        "form", F.col("first.doc").alias("keeper"), F.lit(None).cast("array<int>").alias("words")
    )
    gone = gone.union(equal)
    return lines.join(gone, "form").filter(~F.col("doc").eqNullSafe(F.col("keeper"))).select("doc", "line_no", "words")


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 5,
    depth: int = 2,
    similarity: float = 0.7,
    min_tokens: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per input row: ``id_col``, the remaining ``text``, ``n_lines`` and ``n_dropped``.

    A template recurs if at least ``min_docs`` documents have it; all but the
    smallest id's lose its lines. Templates keep at least ``similarity`` of
    their tokens fixed, and tokens with digits never are; lines with too many
    of those, such as rows of numbers, recur by their exact text only. So do
    lines of fewer than ``min_tokens`` tokens; those without letters always stay.
    A null text stays null and has no lines. Rows equal in id and text are one
    document and keep or lose the same lines; ids may be null. The columns in
    ``carry`` follow unchanged; others aren't read.
    """
    gone = recurring_lines(docs, id_col, text_col, min_docs, depth, similarity, min_tokens)
    per_doc = gone.groupBy("doc").agg(F.collect_list(F.struct("line_no", "words")).alias("_gone"))  # at most two for each of its lines
    per_doc = per_doc.select(F.xxhash64("doc").alias("_doc"), "_gone")
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.xxhash64(_document(id_col, text_col)).alias("_row"), F.struct(F.lit(0), *carry).alias("_carried"))
    lines = F.split("text", "\n")

    def alike(gone: Column) -> Column:
        same = F.zip_with(_tokens(F.get(lines, gone.line_no)), gone.words, lambda t, word: F.hash(t) == word)
        return gone.words.isNull() | (F.size(F.filter(same, lambda s: s)) >= similarity * F.size(gone.words))

    # Neither side has a bound that would allow a broadcast.
    rows = rows.hint("merge").join(per_doc, F.col("_row") == F.col("_doc"), "left").select(
        id_col, "text", "_carried", F.array_distinct(F.transform(F.filter("_gone", alike), lambda g: g.line_no)).alias("_gone")
    )
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return rows.select(
        id_col, F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n_dropped"),
        *(F.col("_carried")[c].alias(c) for c in carry),
    )
