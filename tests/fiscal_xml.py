"""Builders of small fiscal XML payloads. All ids, keys and names are made up for the tests."""

from __future__ import annotations

import base64
import tempfile

from fiscalflow.sources.tables import SCHEMAS, table_path


def b64(text: str, encoding: str = "utf-8") -> str:
    return base64.b64encode(text.encode(encoding)).decode()


def nfe(key: str, issued: str | None, issuer: str, recipient: str, with_id: bool = True, prefix: str = "") -> str:
    p = f"{prefix}:" if prefix else ""
    ns = f' xmlns:{prefix}="http://example.test/nfe"' if prefix else ' xmlns="http://example.test/nfe"'
    ide = f"<{p}ide><{p}dhEmi>{issued}</{p}dhEmi></{p}ide>" if issued is not None else f"<{p}ide/>"
    idattr = f' Id="NFe{key}"' if with_id else ""
    return (
        f'<?xml version="1.0" encoding="UTF-8"?><{p}nfeProc{ns}><{p}NFe><{p}infNFe{idattr}>{ide}'
        f"<{p}emit><{p}CNPJ>{issuer}</{p}CNPJ></{p}emit><{p}dest><{p}CNPJ>{recipient}</{p}CNPJ></{p}dest>"
        f"</{p}infNFe><Signature/></{p}NFe></{p}nfeProc>"
    )


def cte(key: str, issued: str, parties: dict[str, str], toma: str | None = None, toma4: str | None = None) -> str:
    tomas = f"<toma3><toma>{toma}</toma></toma3>" if toma is not None else ""
    if toma4:
        tomas += f"<toma4><CNPJ>{toma4}</CNPJ></toma4>"
    body = "".join(f"<{k}><CNPJ>{v}</CNPJ></{k}>" for k, v in parties.items())
    return (
        f'<cteProc xmlns="http://example.test/cte"><CTe><infCte Id="CTe{key}"><ide><dhEmi>{issued}</dhEmi>'
        f"{tomas}</ide>{body}</infCte></CTe></cteProc>"
    )


def event(key: str, event_id: str, kind: str | None, at: str, root: str = "procEventoNFe") -> str:
    wrapper = "eventoNFe" if root == "procEventoNFe" else "eventoCTe"
    ch = "chNFe" if root == "procEventoNFe" else "chCTe"
    tp = f"<tpEvento>{kind}</tpEvento>" if kind else ""
    return (
        f'<{root} xmlns="http://example.test/ev"><{wrapper}><infEvento Id="ID{event_id}"><{ch}>{key}</{ch}>'
        f"<dhEvento>{at}</dhEvento>{tp}</infEvento></{wrapper}><retEvento><infEvento><cStat>135</cStat>"
        f"</infEvento></retEvento></{root}>"
    )


def key(yymm: str, issuer: str, model: str = "55", n: int = 1) -> str:
    """A 44-digit access key: UF, yyMM, issuer, model, series, number, form, code, check."""
    return f"35{yymm}{issuer}{model}001{n:09d}1{n:08d}0"


def made_up_root(spark, **tables) -> str:
    """A data root that holds the given rows; all other tables are empty."""
    root = tempfile.mkdtemp(prefix="fiscalflow-root-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(table_path(root, name))
    return root
