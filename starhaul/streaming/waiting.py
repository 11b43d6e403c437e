"""Resolve streaming facts against late-arriving dimension members."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from starhaul.functions.columns import (
    all_not_null,
    alias_columns,
    explode_structs,
    make_struct,
    union_all,
)
from starhaul.operators.changes import latest_revisions
from starhaul.operators.joins import lookup
from starhaul.session import work_table
from starhaul.sources.tables import Star, open_star
from starhaul.sources.warehouse import Draft, Warehouse
from starhaul.star.facts import MEMBER_KEYS, SLIM_FACT_COLUMNS, MemberLookup
from starhaul.streaming.lines import FACT_INPUTS
from starhaul.streaming.runtime import warehouse_writer

# Facts resolved by the stored dimensions are immutable. The rest get a new revision whenever a matching member arrives.
SETTLED_FACTS = "settled_facts"
WAITING_FACTS = "waiting_facts"

_ARRIVED_MEMBERS = "arrived_members"
_PASSTHROUGH_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "sales",
)
_RESULT_COLUMNS = (*SLIM_FACT_COLUMNS, "resolved", "missing", "resolved_at")

_get_latest_facts = partial(latest_revisions, per=["fact_id"])


def resolve_facts(
    lines: DataFrame,
    arrivals: DataFrame,
    warehouse: Warehouse,
    star_path: str | None = None,
) -> DataStreamWriter:
    """Store a fact for each incoming order line and resolve it from a stream of late-arriving dimension members.

    Members are looked up in the stored dimensions as of the line's arrival (read from ``warehouse`` unless
    ``star_path`` is given), falling back to the member's earliest arrival. Either stream may run ahead, and
    pending facts never expire. Read the result with :func:`read_resolved_facts`.
    """
    member_lookup = MemberLookup()

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        star = open_star(draft.spark, star_path) if star_path else Star(draft)
        facts = member_lookup.find(
            batch.filter("line IS NOT NULL").select("line.*"), star
        )
        _update_facts(
            draft,
            facts,
            _extract_members(batch.filter("arrival IS NOT NULL").select("arrival.*")),
        )

    streams = [
        lines.select(struct(*FACT_INPUTS).alias("line")),
        arrivals.select(struct("*").alias("arrival")),
    ]
    return warehouse_writer(union_all(streams), warehouse, WAITING_FACTS, apply_batch)


def read_resolved_facts(warehouse: Warehouse) -> DataFrame:
    """Return one fact per line, with its missing dimensions or the arrival time of the last member it needed."""
    release = warehouse.current()
    return release.read(SETTLED_FACTS).unionByName(
        _get_latest_facts(release.read(WAITING_FACTS)).select(*_RESULT_COLUMNS)
    )


def _update_facts(draft: Draft, facts: DataFrame, members: DataFrame) -> None:
    is_missing = {name: isnull(f"{name}_found") for name in MEMBER_KEYS}
    fact_columns = {
        # Lines can be duplicated, so each fact gets a generated ID. Materializing the facts keeps the IDs stable.
        "fact_id": concat_ws(":", lit(draft.number), monotonically_increasing_id()),
        "given": struct(
            *_PASSTHROUGH_COLUMNS, *(f"{name}_found" for name in MEMBER_KEYS)
        ),
        "wanted": array_compact(
            array(*(when(is_missing[name], _member_key(name)) for name in MEMBER_KEYS))
        ),
    }
    new_facts = work_table(facts.select(*alias_columns(fact_columns)))
    pending_facts = new_facts.filter("size(wanted) > 0")
    if draft.has(WAITING_FACTS):
        # An out-of-order arrival can still be a member's earliest, so resolved facts are re-evaluated too.
        stored_facts = draft.read(WAITING_FACTS).select(
            *fact_columns, explode("wanted").alias("member")
        )
        affected_facts = lookup(
            stored_facts, members.select("member").distinct(), "member", "left_semi"
        )
        pending_facts = work_table(
            pending_facts.unionByName(affected_facts.drop("member"))
        )
    draft.append(_ARRIVED_MEMBERS, members, condense=_get_earliest_arrivals)

    required_members = pending_facts.withColumn("member", explode("wanted"))
    earliest_arrivals = _get_earliest_arrivals(
        lookup(
            draft.read(_ARRIVED_MEMBERS),
            required_members.select("member").distinct(),
            "member",
            "left_semi",
        )
    )
    enriched_facts = (
        lookup(required_members, earliest_arrivals, "member")
        .groupBy("fact_id")
        .agg(
            *(first(name).alias(name) for name in ("given", "wanted")),
            *(
                F.max(when(col("dimension") == name, col("id"))).alias(name)
                for name in MEMBER_KEYS
            ),
            F.max("arrived_at").alias("arrived_at"),
        )
    )
    revised_facts = enriched_facts.select(
        "fact_id",
        "given",
        "wanted",
        lit(draft.number).alias("revision"),
        *_result_columns(),
    )
    draft.append(WAITING_FACTS, revised_facts, condense=_get_latest_facts)
    null_columns = dict.fromkeys(MEMBER_KEYS, lit(None)) | {
        "arrived_at": lit(None).cast("timestamp_ntz")
    }
    draft.append(
        SETTLED_FACTS,
        new_facts.filter("size(wanted) = 0")
        .withColumns(null_columns)
        .select(*_result_columns()),
    )


def _member_key(dimension: str) -> Column:
    """Build a join key from the dimension name and natural key. Null if any part is null, since nulls never match."""
    key_columns = MEMBER_KEYS[dimension]
    key_parts = array(
        lit(dimension), *(col(column).cast("string") for column in key_columns)
    )
    return when(all_not_null(*key_columns), to_json(key_parts))


def _extract_members(arrivals: DataFrame) -> DataFrame:
    member_structs = (
        make_struct(dimension=lit(name), member=_member_key(name), id=f"{name}_id")
        for name in MEMBER_KEYS
    )
    return arrivals.select(
        "arrived_at", "arrival_id", explode_structs(member_structs)
    ).filter(all_not_null("member", "id"))


def _get_earliest_arrivals(members: DataFrame) -> DataFrame:
    earliest = F.min(struct("arrived_at", "arrival_id", "dimension", "id")).alias(
        "first"
    )
    return (
        members.groupBy("member")
        .agg(earliest)
        .select("member", "first.*")
        .select(*members.columns)
    )


def _result_columns() -> list[Column]:
    """Build the output columns from the original values in ``given`` and each dimension's late-arriving ID."""
    member_ids = {name: coalesce(f"given.{name}_found", name) for name in MEMBER_KEYS}
    is_resolved = all_not_null(*member_ids.values())
    columns = {name: col(f"given.{name}") for name in _PASSTHROUGH_COLUMNS} | {
        "shipping_id": member_ids["shipping"],
        "region_id": member_ids["region"],
        "resolved": is_resolved,
        "missing": array_compact(
            array(
                *(
                    when(member_id.isNull(), name)
                    for name, member_id in member_ids.items()
                )
            )
        ),
        "resolved_at": when(is_resolved, col("arrived_at")),
    }
    return alias_columns({name: columns[name] for name in _RESULT_COLUMNS})
