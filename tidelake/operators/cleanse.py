"""Contract-driven cleansing: deduplicate, type and validate rows.

The central value is the *tagged frame* of an entity: one row per surviving delivered row, held
twice, as the struct ``delivered`` of its original strings and as the struct ``typed`` of parsed
values, both with lineage; the number of delivered copies it stands for (``_copies``); and the
list of violated rules (``_reasons``). A stored layer is one of the structs expanded.

Reasons are ``code:field`` strings. Codes with an E come from enforced rules, in the order of the
contract, the references last (E03). When the documented contract is asked for, those with a D follow: the
row breaks a rule that is only documented, or refers to a parent that does (D03). So one pass tells
both which rows are valid now and which would stay valid under the whole contract.
"""

from __future__ import annotations

from typing import Mapping, NamedTuple, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..contracts import Contract, parents_first
from ..contracts.rules import REFERENCE, DuringParent, Row, broken_rules
from ..functions.parse import is_present
from .lookup import look_up
from .marks import flag_marked, marked_keys

DAY = "ingest_date"
LINEAGE = ("_ingest_date", "_source_file", "_load_ts", "_batch_id")
COPIES = "_copies"
REASONS = "_reasons"
DELIVERED = "delivered"
TYPED = "typed"
MET = "_documented_met"


def _listed(reasons: Sequence[Column]) -> Column:
    """The reasons that aren't null."""
    return F.array_compact(F.array(*reasons).cast("array<string>"))


def _lineage_cols(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE if c in df.columns]


def deduplicate(raw: DataFrame, contract: Contract, day_col: str = DAY) -> DataFrame:
    """Keep one row per non-empty key and day; add ``_copies``, the delivered rows it replaces.

    Implemented as one aggregation whose partial step runs before the shuffle, so a key repeated
    many times collapses inside each map task instead of landing whole in one reducer. The
    survivor is the smallest row by its contract fields, then lineage, which makes the choice
    independent of partitioning. Rows with a null or empty key get a unique grouping value and
    are never merged.
    """
    key = F.col(contract.key)
    carried = contract.field_names + _lineage_cols(raw)
    group_key = F.when(is_present(key), F.concat(F.lit("k"), key)).otherwise(
        F.concat(F.lit("u"), F.monotonically_increasing_id().cast("string"))
    )
    agg = raw.groupBy(F.col(day_col), group_key.alias("__dedup_key")).agg(
        F.min(F.struct(*[F.col(c) for c in carried])).alias(DELIVERED),
        F.count(F.lit(1)).alias(COPIES),
    )
    return agg.drop("__dedup_key")


class Rules(NamedTuple):
    """A contract as Spark expressions over the delivered row. Built once, they serve any number of days."""

    typed: Column
    reasons: Column


def compile_rules(contract: Contract, lineage: Sequence[str] = LINEAGE, documented: bool = False) -> Rules:
    """The typed row with its lineage, and the reasons of every rule that needs no parent."""
    row = Row(contract.types(), F.col(DELIVERED).getField, F.col(DAY))
    reasons = broken_rules(contract.enforced(), row, "E")
    if documented:
        reasons += broken_rules([r for r in contract.documented if not isinstance(r, DuringParent)], row, "D")
    values = [c.alias(n) for n, c in row.value.items()] + [F.col(DELIVERED)[c].alias(c) for c in lineage]
    return Rules(F.struct(*values).alias(TYPED), _listed(reasons).alias(REASONS))


def accepted_rows(tagged: DataFrame, day_col: str = DAY) -> DataFrame:
    """Rows that keep the enforced rules, and whether they also meet the documented contract."""
    return tagged.where(keeps_enforced()).select(f"{TYPED}.*", day_col, is_valid().alias(MET))


def _within(contract: Contract, field: str, documented: bool) -> list[DuringParent]:
    """Documented rules that compare a row with the parent that ``field`` refers to."""
    return [r for r in contract.documented if documented and isinstance(r, DuringParent) and r.reference == field]


def match(
    raw: DataFrame,
    contract: Contract,
    parents: Mapping[str, DataFrame],
    contracts: Mapping[str, Contract],
    day_col: str = DAY,
    documented: bool = False,
) -> DataFrame:
    """Deduplicated rows, with what each reference finds among the parent's valid rows of that day.

    These rows hold all that ``judge`` needs and are much narrower than what it makes of them, so
    they are the ones to shuffle and to keep. With ``documented``, ``parents`` are ``accepted_rows``.
    """
    out = deduplicate(raw, contract, day_col)
    for ref in contract.references:
        columns = {contracts[ref.parent].key: f"__{ref.field}_found", **({MET: f"__{ref.field}_met"} if documented else {}),
                   **{c: f"__{ref.field}_{c}" for r in _within(contract, ref.field, documented) for c in (r.start, r.end)}}
        side = parents[ref.parent]
        if not documented:  # a mark is enough; the key is in the row already
            side = side.select(day_col, F.col(contracts[ref.parent].key), F.lit(True).alias("__mark"))
            columns = {"__mark": f"__{ref.field}_found"}
        out = look_up(out, f"{DELIVERED}.{ref.field}", side, contracts[ref.parent].key, columns, day_col=day_col)
    return out


def match_doubtful(raw: DataFrame, contract: Contract, parents: Mapping[str, DataFrame], contracts: Mapping[str, Contract]) -> DataFrame:
    """The rows of ``match``, found by shuffling few of them; the others stay together as they were read.

    Most rows have a key of their own and parents that are valid. Keys alone tell which rows may not, and
    only those are matched. ``raw`` is read several times, so it should be stored.
    """
    key = F.xxhash64(DAY, contract.key)
    repeated = raw.where(is_present(contract.key)).groupBy(key.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    doubts = [(key, marked_keys(repeated.select("hash")))]
    for ref in contract.references:
        valid = parents[ref.parent].select(DAY, F.col(contracts[ref.parent].key).alias(ref.field))
        missing = raw.where(is_present(ref.field)).select(DAY, ref.field).distinct().join(valid, [DAY, ref.field], "left_anti")
        doubts.append((F.xxhash64(DAY, ref.field), marked_keys(missing.select(F.xxhash64(DAY, ref.field).alias("hash")))))
    rows = flag_marked(raw, doubts, "__doubtful")
    clear = rows.where("not __doubtful").select(
        DAY, F.struct(*contract.field_names, *_lineage_cols(raw)).alias(DELIVERED), F.lit(1).cast("long").alias(COPIES),
        *[F.lit(True).alias(f"__{ref.field}_found") for ref in contract.references])
    doubtful = match(rows.where("__doubtful").drop("__doubtful"), contract, parents, contracts)
    return clear.unionByName(doubtful.hint("rebalance", DAY))


def judge(matched: DataFrame, contract: Contract, rules: Rules, day_col: str = DAY, documented: bool = False) -> DataFrame:
    """The tagged frame of matched rows: typed values, and the reasons of every rule that they break.

    A non-empty reference without a valid parent that day gives E03; an empty one already carries
    E01. With ``documented``, children of parents that don't meet the documented contract get D03.
    """
    reasons = [F.col(REASONS)]
    for ref in contract.references:
        found = F.col(f"__{ref.field}_found").isNotNull()
        broken = [F.when(is_present(F.col(DELIVERED)[ref.field]) & ~found, F.lit(f"E{REFERENCE}:{ref.field}"))]
        if documented:
            broken.append(F.when(~F.col(f"__{ref.field}_met"), F.lit(f"D{REFERENCE}:{ref.field}")))
        for r in _within(contract, ref.field, documented):
            outside = r.outside(F.col(TYPED)[r.field], F.col(f"__{ref.field}_{r.start}"), F.col(f"__{ref.field}_{r.end}"))
            broken.append(F.when(found & outside, F.lit(f"D{r.number}:{r.field}")))
        reasons.append(_listed(broken))
    return matched.select("*", *rules).select(day_col, DELIVERED, COPIES, TYPED, F.concat(*reasons).alias(REASONS))


def tag(
    raw: DataFrame,
    contract: Contract,
    parents: Mapping[str, DataFrame],
    contracts: Mapping[str, Contract],
    day_col: str = DAY,
    documented: bool = False,
) -> DataFrame:
    """Deduplicate, type and validate one entity: the tagged frame."""
    rules = compile_rules(contract, _lineage_cols(raw), documented)
    return judge(match(raw, contract, parents, contracts, day_col, documented), contract, rules, day_col, documented)


def keeps_enforced() -> Column:
    """No reason comes from an enforced rule."""
    return ~F.exists(REASONS, lambda r: F.startswith(r, F.lit("E")))


def is_valid() -> Column:
    return F.size(F.col(REASONS)) == 0


def valid_rows(tagged: DataFrame, day_col: str = DAY) -> DataFrame:
    """The processed layer: typed values and lineage of rows that break no rule."""
    return tagged.where(is_valid()).select(f"{TYPED}.*", day_col)


def rejected_rows(tagged: DataFrame, day_col: str = DAY) -> DataFrame:
    """The quarantine layer: rejected rows as delivered, with the list of their reasons."""
    return tagged.where(~is_valid()).select(f"{DELIVERED}.*", F.col(REASONS).alias("error_reasons"), day_col)


def stored_reasons(rejected: DataFrame) -> DataFrame:
    """Reasons joined by ';', as the quarantine layer stores them."""
    return rejected.withColumn("error_reasons", F.array_join("error_reasons", ";"))


def cleanse_all(
    raw_by_entity: Mapping[str, DataFrame],
    contracts: Mapping[str, Contract],
    day_col: str = DAY,
    documented: bool = False,
) -> dict[str, DataFrame]:
    """Tagged frames of all entities, parents first, composed lazily.

    A child's references are checked against the parent's valid rows of the same day, so a
    rejected parent rejects its children down the whole key graph.
    """
    parents_of = accepted_rows if documented else valid_rows
    tagged: dict[str, DataFrame] = {}
    for name in parents_first(contracts):
        parents = {ref.parent: parents_of(tagged[ref.parent], day_col) for ref in contracts[name].references}
        tagged[name] = tag(raw_by_entity[name], contracts[name], parents, contracts, day_col, documented=documented)
    return tagged


def fields_of(codes: str) -> Column:
    """Fields whose reasons have a code of this pattern, sorted by name."""
    found = F.filter(REASONS, lambda r: F.regexp_like(r, F.lit(f"^({codes}):")))
    return F.array_sort(F.array_distinct(F.transform(found, lambda r: F.substring_index(r, ":", -1))))


def entity_counts(tagged: DataFrame, entity: str, day_col: str = DAY) -> DataFrame:
    """raw, valid, quarantined and duplicate-removed rows per day of one tagged frame."""
    return tagged.groupBy(day_col).agg(
        F.sum(COPIES).cast("long").alias("raw_rows"),
        F.count_if(is_valid()).cast("long").alias("valid_rows"),
        F.count_if(~is_valid()).cast("long").alias("quarantined_rows"),
        (F.sum(COPIES) - F.count(F.lit(1))).cast("long").alias("duplicates_removed"),
    ).select(F.lit(entity).alias("entity"), F.col(day_col).alias("ingest_date"),
             "raw_rows", "valid_rows", "quarantined_rows", "duplicates_removed")
