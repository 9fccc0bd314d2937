"""Switching flows between assortments and their roll-ups.

For two assortments i and j of one scope whose switches have opposite signs,
flow(i <- j) = |switch_j| x switch_i / W; it is positive when i gained from j
and flow(j <- i) = -flow(i <- j).

Pairs are formed inside each scope: the decomposition has already clustered
the rows on the scope, so the scope's assortments are gathered into an array
without another shuffle, and the array is exploded into one row per partner.  A scope holds one customer's
assortments, so the array is bounded by the number of assortments however
large the data grows, and the upstream plan runs once (a self-join would scan
and aggregate the sales twice).  NULL customers never match, so they get no
partners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import MEASURE_TYPE, ZERO_TOLERANCE, exact_total
from switchyard.operators.labels import OTHER, PROMO_SUFFIX
from switchyard.operators.lifecycle import YEARLY_SCOPE


def pair_flow(target_switch: Column, source_switch: Column, switch_total: Column) -> Column:
    """Signed flow into the target from the source; 0 unless signs differ."""
    return F.when(
        target_switch * source_switch < 0, F.abs(source_switch) * target_switch / switch_total
    ).otherwise(F.lit(0.0))


def scope_partners(
    decomposed: DataFrame,
    scope: Sequence[str],
    fields: dict[str, str],
    targets: Column | None = None,
    target_col: str = "assortment",
) -> DataFrame:
    """Each target row (all rows, or those matching ``targets``) with
    ``_partner``: one other row of the same scope (its columns renamed by
    ``fields``, source name -> field), or NULL when the scope has no other
    assortment or the customer is NULL.  One row per partner."""
    gathered = F.collect_list(F.struct(*[F.col(c).alias(a) for c, a in fields.items()])).over(
        Window.partitionBy(*scope)
    )
    rows = decomposed.withColumn("_partners", gathered)
    if targets is not None:
        rows = rows.filter(targets)
    target = F.col(target_col)
    known = F.col("customer_id").isNotNull()
    key = fields[target_col]
    others = F.filter(F.col("_partners"), lambda p: known & (p[key] != target))
    return rows.withColumn("_partner", F.explode_outer(others)).drop("_partners")


def switching_pairs(decomposed: DataFrame, scope: Sequence[str] = YEARLY_SCOPE) -> DataFrame:
    """One row per ordered pair of different assortments of a known customer,
    zero flows kept; a row without partner gives a NULL source and flow 0.

    Each scope is one row with an array of its assortments, exploded once for the
    targets and once for their sources, so that no row carries a copy of the array."""
    scopes = decomposed.groupBy(*scope).agg(
        F.collect_list(F.struct("assortment", "switch", "switch_total")).alias("_all"),
        (F.min("assortment") == F.max("assortment")).alias("_single"),
    )
    targets = scopes.select("*", F.explode("_all").alias("_target"))
    target, source = F.col("_target"), F.col("_source")
    alone = F.col("customer_id").isNull() | target["assortment"].isNull() | F.col("_single")
    nobody = F.array(F.lit(None).cast(scopes.schema["_all"].dataType.elementType))
    paired = targets.select(*scope, "_target", F.explode(F.when(alone, nobody).otherwise(F.col("_all"))).alias("_source"))
    flow = pair_flow(target["switch"], source["switch"], target["switch_total"])
    extra = [k for k in scope if k not in ("customer_id", "launch_date")]
    return paired.where(source.isNull() | (source["assortment"] != target["assortment"])).select(
        "customer_id",
        "launch_date",
        *extra,
        target["assortment"].alias("target_assortment"),
        source["assortment"].alias("source_assortment"),
        flow.alias("flow"),
    )


def hierarchy_labels(hierarchy: DataFrame, prefix: str) -> DataFrame:
    """Hierarchy columns renamed for one end of a pair, NULLs as 'Other'."""
    return broadcast_if_bounded(
        hierarchy.select(
            F.col("assortment").alias(f"{prefix}_assortment"),
            F.coalesce(F.col("node"), F.lit(OTHER)).alias(f"{prefix}_node"),
            F.coalesce(F.col("product_group"), F.lit(OTHER)).alias(f"{prefix}_product_group"),
        )
    )


def label_pairs(pairs: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Node and product group of both ends; missing values become 'Other'."""
    out = pairs.join(hierarchy_labels(hierarchy, "target"), "target_assortment", "left").join(
        hierarchy_labels(hierarchy, "source"), "source_assortment", "left"
    )
    fill = {c: OTHER for c in ["target_node", "target_product_group", "source_node", "source_product_group"]}
    return out.na.fill(fill).select(
        "customer_id",
        "launch_date",
        "target_assortment",
        "source_assortment",
        "flow",
        "target_node",
        "target_product_group",
        "source_node",
        "source_product_group",
    )


def flow_sums(pairs: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Net flow per target x source assortment, kept as an exact decimal
    (``_net``), with both ends' node and product group ('Other' if missing).

    Pairs (labelled or not) are summed on the two assortment names first -
    at most (number of assortments)^2 rows, combined map-side - and only
    that small table is labelled.  Labels depend on the assortment alone, so
    the groups are those of the labelled pairs; decimal sums are exact, so
    every roll-up of ``_net`` equals summing the pairs directly."""
    sums = pairs.groupBy("target_assortment", "source_assortment").agg(
        exact_total("flow").alias("_net")
    )
    out = sums.join(hierarchy_labels(hierarchy, "target"), "target_assortment", "left").join(
        hierarchy_labels(hierarchy, "source"), "source_assortment", "left"
    )
    fill = {c: OTHER for c in ["target_node", "target_product_group", "source_node", "source_product_group"]}
    return out.na.fill(fill).select(
        "target_assortment",
        "target_node",
        "target_product_group",
        "source_assortment",
        "source_node",
        "source_product_group",
        "_net",
    )


def assortment_switching_matrix(flows: DataFrame) -> DataFrame:
    """Net flow per target x source assortment, with both ends' labels
    (``flows`` from :func:`flow_sums`)."""
    return flows.select(
        "target_assortment",
        "target_node",
        "target_product_group",
        "source_assortment",
        "source_node",
        "source_product_group",
        F.col("_net").cast("double").alias("net_flow"),
    )


def node_switching_matrix(flows: DataFrame) -> DataFrame:
    """Net flow per (node, product group) x (node, product group)."""
    keys = ["target_node", "target_product_group", "source_node", "source_product_group"]
    return flows.groupBy(*keys).agg(F.sum("_net").cast("double").alias("net_flow"))


def top_switch_in(
    flows: DataFrame,
    target_group: str = "Poultry",
    source_groups: Sequence[str] = ("Red meat", "Poultry"),
    min_flow: float = 20000.0,
) -> DataFrame:
    """Targets of ``target_group`` whose net inflow from each source group is
    strictly above ``min_flow``, ranked within node (ties by assortment)."""
    agg = (
        flows.filter(
            (F.col("target_product_group") == target_group)
            & F.col("source_product_group").isin(*source_groups)
        )
        .groupBy(
            F.col("source_product_group").alias("source_group"),
            "target_assortment",
            "target_node",
            "target_product_group",
        )
        .agg(F.sum("_net").cast("double").alias("net_flow"))
        .filter(F.col("net_flow") > F.lit(float(min_flow)))
    )
    w = Window.partitionBy("source_group", "target_node").orderBy(
        F.col("net_flow").desc(), F.col("target_assortment").asc()
    )
    return agg.withColumn("rank_in_node", F.row_number().over(w).cast("long"))


def ranked_switching_matrix(matrix: DataFrame) -> DataFrame:
    """Positive net flows with a known source, ranked within their target."""
    w = Window.partitionBy("target_assortment").orderBy(
        F.col("net_flow").desc(), F.col("source_assortment").asc()
    )
    return (
        matrix.filter(F.col("source_assortment").isNotNull() & (F.col("net_flow") > 0))
        .select("target_assortment", "source_assortment", "net_flow")
        .withColumn("rank_in_target", F.row_number().over(w).cast("long"))
    )


def customer_switching_detail(labelled: DataFrame, target_assortment: str) -> DataFrame:
    """Nonzero pairs into one target assortment, for tracing customers."""
    return labelled.filter(
        (F.col("target_assortment") == target_assortment)
        & F.col("source_assortment").isNotNull()
        & (F.col("flow") != 0)
    ).select("customer_id", "target_assortment", "source_assortment", "flow", "source_product_group")


def customer_switching_trace(pairs: DataFrame, customer_id: str | None = None, leave_out: str = PROMO_SUFFIX) -> DataFrame:
    """All pairs of one customer, but for sources whose name contains ``leave_out``.

    By default the customer is the first, by id, with a flow that is not 0.  Flows stay as
    they were worked out over all sources.  A target without a source left has one row,
    with a NULL source and flow 0."""
    if customer_id is None:
        first = pairs.where(F.abs("flow") > ZERO_TOLERANCE).agg(F.min("customer_id").alias("customer_id"))
        own = pairs.join(F.broadcast(first), "customer_id", "left_semi")
    else:
        own = pairs.where(F.col("customer_id") == customer_id)
    wanted = F.col("source_assortment").isNotNull() & ~F.col("source_assortment").contains(leave_out)
    kept = F.collect_list(F.when(wanted, F.struct("source_assortment", "flow")))
    return (
        own.groupBy("customer_id", "launch_date", "target_assortment")
        .agg(kept.alias("_kept"))
        .select("customer_id", "launch_date", "target_assortment", F.explode_outer("_kept").alias("_s"))
        .select(
            "customer_id",
            "launch_date",
            "target_assortment",
            "_s.source_assortment",
            F.coalesce("_s.flow", F.lit(0.0)).alias("flow"),
        )
    )


def switched_customers(labelled: DataFrame, source_group: str, target_group: str) -> DataFrame:
    """Known customers who on balance moved from one product group to another.

    ``main_source`` and ``main_target`` are the assortments with the largest flow out
    and in; equal ones go by name.  A customer's windows hold pairs of assortments, so
    they are bounded by the catalogue."""
    flow = F.sum(F.col("flow").cast(MEASURE_TYPE))
    pairs = (
        labelled.where(
            F.col("customer_id").isNotNull()
            & (F.col("source_product_group") == source_group)
            & (F.col("target_product_group") == target_group)
        )
        .groupBy("customer_id", "source_assortment", "target_assortment")
        .agg(flow.alias("_flow"))
    )

    def largest(end: str) -> Column:
        return F.min(F.struct((-F.col(f"_{end}")).alias("_least"), F.col(f"{end}_assortment").alias("name")))["name"]

    def total(*keys: str) -> Column:
        return F.sum("_flow").over(Window.partitionBy("customer_id", *keys))

    return (
        pairs.withColumn("_source", total("source_assortment"))
        .withColumn("_target", total("target_assortment"))
        .groupBy("customer_id")
        .agg(
            F.sum("_flow").cast("double").alias("net_flow"),
            largest("source").alias("main_source"),
            largest("target").alias("main_target"),
        )
        .where(F.col("net_flow") > ZERO_TOLERANCE)
    )
