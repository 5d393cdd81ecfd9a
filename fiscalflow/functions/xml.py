"""Decoding and parsing of fiscal XML payloads, entirely with built-in expressions.

A payload is base64 text of one XML document. Decoding follows the usual
lenient base64 rule (characters outside the alphabet are dropped, padding is
required), reads UTF-8 unless the declaration says ISO-8859-1 and ignores a
byte-order mark. ``from_xml`` reads elements by their local name
(``ignoreNamespace``), so prefixed elements (``nfe:``) parse like plain ones
without rewriting the text. The root element name is read separately,
because ``from_xml`` does not check it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Root elements accepted as documents and as events.
DOCUMENT_ROOTS = {"nfeProc": "NFe", "cteProc": "CTe"}
EVENT_ROOTS = {"procEventoNFe": "NFe", "procEventoCTe": "CTe"}

# The base64 alphabet with its padding character.
BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/="
_B64_JUNK = r"[^A-Za-z0-9+/=]+"
_LATIN_DECL = r"(?i)^\W{0,4}<\?xml[^>]*encoding\s*=\s*[\"'](ISO-8859-1|ISO8859-1|LATIN-?1)[\"']"
_ROOT = r"(?s)^\s*(?:<\?.*?\?>\s*)?(?:<!--.*?-->\s*)*<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)"

_PARTY = T.StructType([T.StructField("CNPJ", T.StringType()), T.StructField("CPF", T.StringType())])
_IDE = T.StructType(
    [
        T.StructField("dhEmi", T.StringType()),
        T.StructField("dEmi", T.StringType()),
        T.StructField("toma3", T.StructType([T.StructField("toma", T.StringType())])),
        T.StructField("toma4", _PARTY),
    ]
)


def _element(name: str, *inner: str) -> T.StructField:
    """A text element, or one that holds the next of ``inner``."""
    return T.StructField(name, T.StructType([_element(*inner)]) if inner else T.StringType())


def _inf(extra: list[str], total: T.StructField) -> T.StructType:
    fields = [T.StructField("_Id", T.StringType()), T.StructField("ide", _IDE), total]
    fields += [T.StructField(p, _PARTY) for p in extra]
    return T.StructType(fields)


_INF_EVENTO = T.StructType(
    [
        T.StructField("_Id", T.StringType()),
        T.StructField("chNFe", T.StringType()),
        T.StructField("chCTe", T.StringType()),
        T.StructField("tpEvento", T.StringType()),
        T.StructField("dhEvento", T.StringType()),
    ]
)
_EVENT_WRAPPER = T.StructType([T.StructField("infEvento", _INF_EVENTO)])

# Narrow all-string schema: only the fields the jobs use are materialised.
FISCAL_XML_SCHEMA = T.StructType(
    [
        T.StructField("_Id", T.StringType()),
        T.StructField("NFe", T.StructType([T.StructField("infNFe", _inf(["emit", "dest"], _element("total", "ICMSTot", "vNF")))])),
        T.StructField(
            "CTe",
            T.StructType([T.StructField("infCte", _inf(["emit", "dest", "rem", "exped", "receb"], _element("vPrest", "vTPrest")))]),
        ),
        T.StructField("evento", _EVENT_WRAPPER),
        T.StructField("eventoNFe", _EVENT_WRAPPER),
        T.StructField("eventoCTe", _EVENT_WRAPPER),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreNamespace": "true"}


def base64_clean(text: Column) -> Column:
    """Base64 text without characters outside the alphabet.

    ``translate`` first counts foreign characters cheaply; the regular
    expression only runs on the rare values that contain some.
    """
    foreign = F.length(F.translate(text, BASE64_ALPHABET, ""))
    return F.when(foreign > 0, F.regexp_replace(text, _B64_JUNK, "")).otherwise(text)


def base64_decode(clean: Column) -> Column:
    """Bytes of clean base64 text; null unless it is whole 4-character groups."""
    return F.when(F.length(clean) % 4 == 0, F.try_to_binary(clean, F.lit("base64")))


def base64_strict(text: Column) -> Column:
    """Spark's own base64 decoding of the text as it is; null when it fails."""
    return F.try_to_binary(text, F.lit("base64"))


def base64_pick(text: Column, strict: Column) -> Column:
    """Bytes of base64 text under the lenient rule, given its strict decoding.

    A text whose strict decoding has exactly ``3 * len / 4 - padding`` bytes
    consists of whole 4-character groups of decoded characters only: any
    skipped character, early ``=`` or missing padding changes that count,
    and Spark's strict decoding rejects characters outside the standard
    alphabet (the URL-safe ``-`` and ``_`` included). The lenient rule then
    keeps the text as it is and yields the same bytes. Both lengths are
    known without a pass over the text, so the character-by-character
    cleaning only runs on the rare values that fail this check.
    """
    n = F.octet_length(text)
    pad = F.when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    canonical = (n % 4 == 0) & (F.octet_length(strict) * 4 == n * 3 - pad * 4)
    return F.when(canonical, strict).otherwise(base64_decode(base64_clean(text)))


def base64_bytes(text: Column) -> Column:
    """Bytes of base64 text after dropping non-alphabet characters; null if undecodable."""
    return base64_pick(text, base64_strict(text))


def xml_text(raw: Column) -> Column:
    """Text of XML bytes: ISO-8859-1 when declared, else UTF-8 (null if invalid).

    A leading byte-order mark is removed. The declaration is looked for in the
    first 1000 bytes.
    """
    head = F.decode(F.substring(raw, 1, 1000), "ISO-8859-1")
    utf8 = F.try_validate_utf8(raw.cast("string"))
    text = F.when(head.rlike(_LATIN_DECL), F.decode(raw, "ISO-8859-1")).otherwise(utf8)
    return F.regexp_replace(text, "^\ufeff", "")


def xml_bytes(text: Column) -> Column:
    """Bytes of XML text in the encoding it declares: ISO-8859-1 or else UTF-8."""
    return F.when(text.rlike(_LATIN_DECL), F.encode(text, "ISO-8859-1")).otherwise(F.encode(text, "UTF-8"))


def root_name(text: Column) -> Column:
    """Local name of the root element (prefix dropped), after any declaration and comments; null if none."""
    name = F.regexp_extract(text, _ROOT, 1)
    return F.when(name != "", name)


def parse_fiscal_xml(text: Column) -> Column:
    """Struct of the fields read from any fiscal root; ``_corrupt_record`` marks malformed XML."""
    return F.from_xml(text, FISCAL_XML_SCHEMA, _XML_OPTIONS)
