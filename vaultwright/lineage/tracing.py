"""Multi-hop traversal of the lineage and relationship graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from vaultwright.catalog.model import ATTRIBUTE, CLASSIFIER, Catalog
from vaultwright.functions.sql import exprs
from vaultwright.operators import graph
from vaultwright.operators.joins import look_up, with_group_totals
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.scratch import MeasuredCheckpoint, checkpoint, measure

_MAX_PAIRS_PER_END = 4


def _get_attribute_ends(catalog: Catalog) -> DataFrame:
    """Return the transformation endpoints that are attributes, each with its ``parent_id``."""
    attributes = catalog.level(ATTRIBUTE).selectExpr("id AS object_id", "parent_id")
    return catalog.transform_ends.join(attributes, "object_id")


def _build_hop_edges(
    endpoints: MeasuredCheckpoint, entry_side: str, exit_side: str
) -> list[DataFrame]:
    """Build the edges for one attribute-to-attribute hop, from ``entry_side`` to ``exit_side``.

    Inputs are joined directly to outputs only if a count shows that the fan-out is small. Otherwise
    each hop uses the transformation as an intermediate node.
    """
    entries = endpoints.frame.where(f"side = '{entry_side}'").selectExpr(
        "object_id AS src", "resource_id"
    )
    exits = endpoints.frame.where(f"side = '{exit_side}'").selectExpr(
        "resource_id", "object_id AS dst"
    )
    pair_count = expr("count_if(side = 'FROM') * count_if(side = 'TO') AS pairs")
    (total_pairs,) = (
        endpoints.frame.groupBy("resource_id")
        .agg(pair_count)
        .selectExpr("coalesce(sum(pairs), 0)")
        .first()
    )
    if total_pairs <= _MAX_PAIRS_PER_END * endpoints.rows:
        return [entries.join(exits, "resource_id")]
    return [entries.toDF("src", "dst"), exits.toDF("src", "dst")]


def _find_representative_origins(
    start_nodes: DataFrame, endpoints: DataFrame, entry_side: str, exit_side: str
) -> DataFrame:
    """Map each ``origin`` with a first hop to a representative (``stand_in``): the smallest origin whose first
    hop reaches the same attributes. All tables that feed a hub attribute can then share one traversal.
    """

    def hash_set(column: str) -> Column:
        return expr(
            f"struct(bit_xor(xxhash64(1, {column})), bit_xor(xxhash64(2, {column}))) AS targets"
        )

    exits = (
        endpoints.where(f"side = '{exit_side}'")
        .select("resource_id", "object_id")
        .distinct()
    )
    entries = (
        endpoints.where(f"side = '{entry_side}'")
        .selectExpr("object_id AS node", "resource_id")
        .join(start_nodes, "node")
    )
    first_hops = (
        look_up(
            entries,
            exits.groupBy("resource_id").agg(hash_set("object_id")),
            ["resource_id"],
            "inner",
        )
        .select("origin", "targets")
        .distinct()
        .groupBy("origin")
        .agg(hash_set("targets"))
    )
    return checkpoint(
        with_group_totals(first_hops, ["targets"], "min(origin) AS stand_in").drop(
            "targets"
        )
    )


def origins(catalog: Catalog) -> DataFrame:
    """Trace each reporting column to all its upstream source columns, with the minimum hop count."""
    reports = catalog.level(ATTRIBUTE, catalog.reporting_model)
    sources = catalog.level(ATTRIBUTE, catalog.source_model)
    endpoints = measure(_get_attribute_ends(catalog))
    # Run one multi-source search to prune ancestors that no source can reach.
    reachable = graph.shortest_hops(
        sources.selectExpr("0 AS origin", "id AS node"),
        *_build_hop_edges(endpoints, "FROM", "TO"),
    )
    endpoints = measure(
        endpoints.frame.join(
            reachable.selectExpr("node AS object_id"), "object_id", "left_semi"
        )
    )
    representatives = _find_representative_origins(
        reports.selectExpr("id AS origin", "id AS node"), endpoints.frame, "TO", "FROM"
    )
    start_nodes = representatives.where("origin = stand_in").selectExpr(
        "origin", "origin AS node"
    )
    return (
        graph.shortest_hops(start_nodes, *_build_hop_edges(endpoints, "TO", "FROM"))
        .where("hops > 0")
        .selectExpr("origin AS stand_in", "node AS origin_id", "hops")
        .join(
            sources.selectExpr("id AS origin_id", "object_path AS origin_path"),
            "origin_id",
        )
        .join(representatives.withColumnRenamed("origin", "report_id"), "stand_in")
        .join(
            reports.selectExpr("id AS report_id", "object_path AS report_path"),
            "report_id",
        )
        .select("report_id", "origin_id", "report_path", "origin_path", "hops")
    )


def analyze_impact(catalog: Catalog) -> DataFrame:
    """Count the business attributes, reporting attributes and rules downstream of each stage table."""
    tables = catalog.level(CLASSIFIER, catalog.source_model).selectExpr(
        "id AS table_id", "object_path"
    )
    endpoints = measure(_get_attribute_ends(catalog))
    # Columns that never appear in lineage are isolated nodes and can be skipped.
    lineage_columns = endpoints.frame.selectExpr(
        "parent_id AS origin", "object_id AS node", "side"
    )
    start_nodes = lineage_columns.join(
        tables.selectExpr("table_id AS origin"), "origin", "left_semi"
    )
    # A table's own columns do not count as affected, so a table with inbound lineage is its own representative.
    target_tables = (
        start_nodes.where("side = 'TO'")
        .selectExpr("origin", "origin AS stand_in")
        .distinct()
    )
    root_nodes = (
        start_nodes.join(target_tables, "origin", "left_anti")
        .select("origin", "node")
        .distinct()
    )
    representatives = checkpoint(
        union_by_name(
            [
                target_tables,
                _find_representative_origins(root_nodes, endpoints.frame, "FROM", "TO"),
            ]
        )
    )

    representative_nodes = start_nodes.join(
        representatives.where("origin = stand_in"), "origin", "left_semi"
    )
    totals = _aggregate_impact(
        catalog,
        graph.BitPackedBFS(
            representative_nodes, *_build_hop_edges(endpoints, "FROM", "TO")
        ),
    )
    table_impact = look_up(
        representatives.withColumnRenamed("origin", "table_id"), totals, ["stand_in"]
    ).drop("stand_in")
    return tables.join(table_impact, "table_id", "left").fillna(0)


def _aggregate_impact(catalog: Catalog, bfs: graph.BitPackedBFS) -> DataFrame:
    attributes = catalog.level(ATTRIBUTE).select(
        expr("id AS node"),
        "parent_id",
        (col("model_id") == catalog.business_model).alias("is_business"),
        (col("model_id") == catalog.reporting_model).alias("is_report"),
    )
    affected = bfs.reached.where("hops > 0").join(attributes, "node")
    rules = (
        affected.where("is_report AND parent_id IS NOT NULL")
        .groupBy("pack", "parent_id")
        .agg(*exprs("bit_or(origins) AS origins", "true AS is_rule"))
    )
    metric_flags = {
        "business_attributes": "is_business",
        "report_attributes": "is_report",
        "affected_rules": "is_rule",
    }
    return (
        union_by_name([affected, rules])
        .groupBy("pack", "origins")
        .agg(
            *(count_if(flag).alias(name) for name, flag in metric_flags.items()),
            F.max("hops").alias("hops"),
        )
        .transform(bfs.unpack)
        .groupBy(expr("origin AS stand_in"))
        .agg(
            *(F.sum(name).alias(name) for name in metric_flags),
            F.max("hops").alias("max_hops"),
        )
    )


def find_clusters(catalog: Catalog) -> DataFrame:
    """Group tables, entities and rules into connected components of the undirected lineage graph."""
    classifiers = catalog.level(CLASSIFIER).selectExpr("id AS node", "model_id")
    ranges = catalog.relationships.selectExpr(
        "relationship_id AS target_id", "range_id AS node"
    )
    endpoints = [
        _get_attribute_ends(catalog).selectExpr(
            "resource_id", "side", "parent_id AS node"
        ),
        catalog.outputs.join(ranges, "target_id").selectExpr(
            "resource_id", "'TO' AS side", "node"
        ),
    ]
    members = (
        union_by_name(endpoints)
        .where("side IN ('FROM', 'TO')")
        .join(classifiers.select("node"), "node")
    )
    # A star graph around one member gives the same connectivity as all of a transformation's edges.
    stars = with_group_totals(
        checkpoint(members),
        ["resource_id"],
        "min(node) AS centre",
        "min(side) < max(side) AS flows",
    )
    edges = stars.where("flows").selectExpr("node AS src", "centre AS dst")
    return graph.connected_components(classifiers, edges).selectExpr(
        "node AS classifier_id",
        "model_id",
        "component AS cluster_id",
        "size AS cluster_size",
    )


def compute_build_order(catalog: Catalog) -> DataFrame:
    """Assign each rule a topological level (``wave``), unless it is on a cycle or blocked by one."""
    rules = catalog.level(CLASSIFIER, catalog.reporting_model).selectExpr(
        "id AS node", "object_path"
    )
    rule_usage = (
        _get_attribute_ends(catalog)
        .join(rules.selectExpr("node AS parent_id"), "parent_id", "left_semi")
        .groupBy("resource_id", expr("parent_id AS node"))
        .agg(*exprs("any(side = 'FROM') AS is_read", "any(side = 'TO') AS is_built"))
    )
    agg_exprs = (
        "count_if(is_read) AS inputs",
        "min(IF(is_read AND is_built, node, NULL)) AS centre",
    )
    endpoints = checkpoint(
        with_group_totals(rule_usage, ["resource_id"], *agg_exprs).where("inputs > 0")
    )
    levels = graph.compute_topological_levels(_build_junction_edges(endpoints)).where(
        "node.kind = 'rule'"
    )
    return (
        rules.join(_count_dependencies(endpoints), "node", "left")
        .join(levels.withColumn("node", col("node.id")), "node", "left")
        .withColumn("wave", expr("IF(dependencies IS NULL, 0, int(wave DIV 2))"))
        .selectExpr(
            "node AS rule_id",
            "object_path",
            "coalesce(dependencies, 0) AS dependencies",
            """CASE WHEN on_cycle THEN 'cyclic' WHEN wave IS NULL THEN 'blocked'
                    ELSE 'ready' END AS build_state""",
            "wave",
        )
    )


def _build_junction_edges(endpoints: DataFrame) -> DataFrame:
    """Route dependencies through junction nodes: m + n edges for m inputs and n outputs, two hops per dependency.

    A rule that is both an input and an output of a transformation must not depend on itself. If there is
    such a rule (``centre``), the other inputs lead to it and it leads to the other outputs.
    """
    rule, centre = (
        f"named_struct('kind', 'rule', 'id', {name})" for name in ("node", "centre")
    )
    before, after = (
        f"named_struct('kind', '{kind}', 'id', resource_id)"
        for kind in ("before", "after")
    )
    edges_expr = f"""stack(4,
        is_read, {rule}, {before},
        is_read AND centre IS NOT NULL, {before}, {centre},
        is_built AND centre IS NOT NULL, {centre}, {after},
        is_built, IF(centre IS NULL, {before}, {after}), {rule}) AS (applies, src, dst)"""
    return (
        endpoints.where("NOT node <=> centre")
        .selectExpr(edges_expr)
        .where("applies")
        .select("src", "dst")
        .distinct()
    )


def _count_dependencies(endpoints: DataFrame) -> DataFrame:
    """Count the other rules that each rule reads, omitting rules with none. The widest transformation only
    contributes its input count; the inputs of the others are enumerated to find additional dependencies.
    """
    inputs = endpoints.where("is_read").selectExpr("resource_id", "node AS input")
    outputs = endpoints.where("is_built")
    widest = outputs.groupBy("node").agg(
        expr("max(struct(inputs - int(is_read) AS inputs, resource_id)) AS widest")
    )
    additional_inputs = (
        look_up(outputs, widest, ["node"])
        .where("resource_id <> widest.resource_id")
        .join(inputs, "resource_id")
        .where("input <> node")
        .select("node", "input", "widest.resource_id")
        .distinct()
        .join(inputs, ["resource_id", "input"], "left_anti")
    )
    counts = union_by_name(
        [
            widest.select("node", "widest.inputs"),
            additional_inputs.selectExpr("node", "1L AS inputs"),
        ]
    )
    return (
        counts.groupBy("node")
        .agg(expr("sum(inputs) AS dependencies"))
        .where("dependencies > 0")
    )


def find_join_paths(catalog: Catalog, target_label: str) -> DataFrame:
    """Return the hop count and next hop of each entity's shortest join path to a target entity."""
    entities = catalog.entities
    edges = checkpoint(
        graph.add_reverse_edges(
            catalog.relationships.selectExpr(
                "domain_id AS src", "range_id AS dst", "relationship_id"
            )
            .join(entities.selectExpr("entity_id AS src"), "src", "left_semi")
            .join(entities.selectExpr("entity_id AS dst"), "dst", "left_semi")
        )
    )
    targets = entities.where(col("entity_label") == target_label)
    distances = graph.shortest_hops(
        targets.selectExpr("0 AS origin", "entity_id AS node"), edges
    )
    next_hops = (
        edges.join(distances.selectExpr("node AS dst", "hops + 1 AS hops"), "dst")
        .groupBy(expr("src AS entity_id"))
        .agg(*exprs("min(struct(hops, relationship_id, dst)) AS step"))
    )
    is_target = col("entity_label").eqNullSafe(target_label)
    return (
        entities.join(next_hops, "entity_id", "left")
        .withColumn("step", when(~is_target, col("step")))
        .select(
            "entity_id",
            "entity_label",
            when(is_target, 0).otherwise(col("step.hops")).alias("hops"),
            *exprs(
                "step.relationship_id AS via_relationship_id",
                "step.dst AS next_entity_id",
            ),
        )
    )
