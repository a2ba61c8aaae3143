"""Conforming drifting export headers to canonical column names.

Spreadsheet exports change header spelling (accents, spaces, case,
abbreviations). A header contract lists, per canonical column, the spellings
seen so far; matching tries the exact spelling, then an accent-, case- and
punctuation-free comparison, then a prefix of that normalised form. All
missing required columns are reported together. The result is one
``select`` of renames (and typed defaults for absent optional columns), so it
costs nothing at run time.

Some columns mix kinds of cells: a weight is a number or pt-BR text, a day is a date
or a serial number. A contract splits them into the two columns that the cleaning
jobs read.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, VariantType

from freightlens.functions.dates import text_timestamp
from freightlens.functions.keys import as_number


@dataclass(frozen=True)
class HeaderContract:
    """Canonical name -> accepted spellings; required names; defaults for the optional ones.

    ``numbers_or_text`` and ``dates_or_serials`` name the two columns that a mixed one becomes.
    """

    name: str
    aliases: dict[str, list[str]]
    required: tuple[str, ...]
    defaults: dict[str, object] = field(default_factory=dict)
    numbers_or_text: dict[str, tuple[str, str]] = field(default_factory=dict)
    dates_or_serials: dict[str, tuple[str, str]] = field(default_factory=dict)


def normalise_header(text: str) -> str:
    """Upper case, accents removed, only letters and digits kept."""
    decomposed = unicodedata.normalize("NFKD", str(text))
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return "".join(ch for ch in plain.upper() if ch.isalnum())


class MissingColumns(ValueError):
    """Raised with every required column that no header matched."""


def resolve_headers(columns: list[str], contract: HeaderContract) -> dict[str, str | None]:
    """Canonical name -> source header (or None), by exact, normalised, then prefix match."""
    exact = {c.strip(): c for c in columns}
    normed = {normalise_header(c): c for c in columns}
    found: dict[str, str | None] = {}
    for canonical, spellings in contract.aliases.items():
        hit = next((exact[s] for s in spellings if s in exact), None)
        if hit is None:
            hit = next((normed[normalise_header(s)] for s in spellings
                        if normalise_header(s) in normed), None)
        if hit is None:
            for s in spellings:
                key = normalise_header(s)
                hit = next((c for n, c in normed.items() if key and n.startswith(key)), None)
                if hit is not None:
                    break
        found[canonical] = hit
    return found


def cells_by_kind(cell: Column, kind: DataType) -> tuple[Column, Column, Column]:
    """A column's numbers, texts and moments, each null where a cell is of another kind."""
    nothing = {t: F.lit(None).cast(t) for t in ("double", "string", "timestamp_ntz")}
    if isinstance(kind, VariantType):
        own = F.schema_of_variant(cell)
        dated = own.startswith("DATE") | own.startswith("TIMESTAMP")
        get = lambda wanted, t: F.when(wanted, F.try_variant_get(cell, "$", t))
        return get((own != "STRING") & ~dated, "double"), get(own == "STRING", "string"), get(dated, "timestamp_ntz")
    if isinstance(kind, NumericType):
        return cell.cast("double"), nothing["string"], nothing["timestamp_ntz"]
    if isinstance(kind, StringType):
        return nothing["double"], cell, nothing["timestamp_ntz"]
    return nothing["double"], nothing["string"], cell.cast("timestamp_ntz")


def conform(df: DataFrame, contract: HeaderContract) -> DataFrame:
    """Rename ``df``'s headers to canonical names; fail naming every missing required column."""
    found = resolve_headers(df.columns, contract)
    missing = [c for c in contract.required if found.get(c) is None]
    if missing:
        raise MissingColumns(
            f"{contract.name}: missing required columns {missing}; present: {df.columns}")
    cols = []
    for canonical, source in found.items():
        if source is not None and canonical in contract.numbers_or_text:
            number, text, _ = cells_by_kind(F.col(f"`{source}`"), df.schema[source].dataType)
            cols += [c.alias(name) for c, name in zip((number, text), contract.numbers_or_text[canonical])]
        elif source is not None and canonical in contract.dates_or_serials:
            number, text, moment = cells_by_kind(F.col(f"`{source}`"), df.schema[source].dataType)
            typed = as_number(text)
            day = F.coalesce(moment, F.when(typed.isNull(), text_timestamp(text)))
            cols += [c.alias(name) for c, name in zip((day, F.coalesce(number, typed)), contract.dates_or_serials[canonical])]
        elif source is not None:
            cols.append(F.col(f"`{source}`").alias(canonical))
        elif canonical in contract.defaults:
            cols.append(F.lit(contract.defaults[canonical]).alias(canonical))
        else:
            cols.append(F.lit(None).cast("string").alias(canonical))
    passthrough = [F.col(c) for c in ("row_seq",) if c in df.columns and c not in found]
    return df.select(*cols, *passthrough)


# Header spellings seen in the freight-savings export.
MANIFEST_HEADERS = HeaderContract(
    name="manifests",
    aliases={
        "ship_date": ["DATA  SAÍDA", "DATA SAÍDA", "DATA  SAIDA", "DATA SAIDA"],
        "manifest_no": ["NUM. ROMANEIO", "NUM ROMANEIO", "ROMANEIO"],
        "vehicle_model": ["MODELO_VEICULO", "MODELO VEICULO", "TIPO VEICULAR"],
        "city": ["CIDADE"],
        "invoice_count": ["Contagem de NFF", "NFF", "QTD NF"],
        "gross_weight": ["Soma de PESO BRUTO", "PESO BRUTO", "PESO"],
        "goods_value": ["Soma de VALOR TOTAL MERC", "VALOR TOTAL MERC", "VALOR"],
        "vehicles": ["QTD VEICULOS", "VEICULOS"],
        "dedicated_freight": ["FRETE_DEDICADO", "FRETE DEDICADO"],
        "shared_freight": ["FRETE_FRACIONADO", "FRETE FRACIONADO"],
    },
    required=("ship_date", "manifest_no", "vehicle_model", "city", "invoice_count",
              "gross_weight", "goods_value", "dedicated_freight", "shared_freight"),
    # One vehicle per manifest when the export has no vehicle-count column.
    defaults={"vehicles": 1.0},
)

# Header spellings of the pending-deliveries export.
PENDING_HEADERS = HeaderContract(
    name="pending_deliveries",
    aliases={
        "customer_name": ["CLIENTE"],
        "city": ["MUNICIPIO"],
        "state": ["ESTADO"],
        "weight": ["ENTREGAPESO"],
    },
    required=("customer_name", "city", "state", "weight"),
    numbers_or_text={"weight": ("weight_num", "weight_text")},
)

# Header spellings of the dedicated and planned truck-order exports.
LOAD_ORDER_HEADERS = HeaderContract(
    name="load_orders",
    aliases={
        "ship_date": ["Data Saida"],
        "truck_no": ["Carro N"],
        "customer_name": ["Razão Social"],
        "weight": ["Peso"],
        "city": ["CIDADE"],
        "state": ["UF"],
    },
    required=("ship_date", "truck_no", "customer_name", "weight"),
    dates_or_serials={"ship_date": ("ship_date", "ship_serial")},
)
