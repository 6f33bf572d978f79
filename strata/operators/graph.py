"""Dependency and lineage graphs: reachability, sources, cycles, components and impact.

The dataset graph has an edge a → b when some flow reads a and writes b; the
version graph has an edge from each input version of a run to each of its
output versions.  Both may contain cycles.

Walks are breadth-first frontier loops over edge DataFrames: each round joins
the frontier to the edges on the node (a shuffle on the node key), removes
pairs already reached with an anti-join, and writes the new pairs to the
session's reliable checkpoint folder so the plan of round k does not carry the
lineage of rounds 1..k-1.  The loop ends when a round adds nothing, so it runs
as many rounds as the longest shortest path, and it stops on cycles because a
pair is never visited twice.  Only a boolean (is the frontier empty?) reaches
the driver each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.materialize import materialize


def dataset_edges(flow_inputs: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Distinct (src, dst) dataset edges: some flow reads src and writes dst."""
    ins = flow_inputs.select("flow_id", F.col("data_id").alias("src")).distinct()
    outs = flow_outputs.select("flow_id", F.col("data_id").alias("dst")).distinct()
    return ins.join(outs, "flow_id").select("src", "dst").distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise one round in the shared checkpoint folder, ending the plan's lineage there."""
    return materialize(df)


def closure(edges: DataFrame, seeds: DataFrame | None = None, max_rounds: int | None = None) -> DataFrame:
    """Least-hop reachability: (root, node, depth) for every node reachable from a root by >= 1 edge.

    ``edges`` has columns src, dst (any comparable type, structs included).
    ``seeds`` has one column ``root`` (the roots to walk from); all edge sources
    when omitted.  A root on a cycle reaches itself with the cycle's length.

    Each round's new pairs are checkpointed once; the visited set is the union
    of those checkpoints, so no round rewrites what earlier rounds found, and
    one anti-join against it drops the pairs already reached.
    """
    e = _cut(edges.select("src", "dst").distinct())
    roots = e.select(F.col("src").alias("root")).distinct() if seeds is None else seeds.select("root").distinct()
    frontier = roots.join(e, roots["root"] == e["src"]).select("root", F.col("dst").alias("node"))
    frontier = _cut(frontier.distinct().withColumn("depth", F.lit(1)))
    reached = frontier
    depth = 1
    while not frontier.isEmpty():
        if max_rounds is not None and depth >= max_rounds:
            break
        depth += 1
        step = frontier.join(e, frontier["node"] == e["src"]).select("root", F.col("dst").alias("node")).distinct()
        fresh = step.join(reached.select("root", "node"), ["root", "node"], "left_anti")
        frontier = _cut(fresh.withColumn("depth", F.lit(depth)))
        reached = reached.unionByName(frontier)
    return reached


def dataset_reachability(flow_inputs: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Every (source_id, target_id) reachable in the dataset graph with the least number of hops."""
    reach = closure(dataset_edges(flow_inputs, flow_outputs))
    return reach.select(F.col("root").alias("source_id"), F.col("node").alias("target_id"), F.col("depth").cast("int"))


def upstream_sources(flow_inputs: DataFrame, flow_outputs: DataFrame, datasets: DataFrame) -> DataFrame:
    """For each derived dataset, the polled sources it depends on, with least distance."""
    sources = datasets.filter(F.col("url").isNotNull()).select(F.col("data_id").alias("root"))
    reach = closure(dataset_edges(flow_inputs, flow_outputs), seeds=sources)
    return reach.filter(F.col("root") != F.col("node")).select(
        F.col("node").alias("data_id"), F.col("root").alias("source_id"), F.col("depth").cast("int")
    )


def _cycle_core(edges: DataFrame) -> DataFrame:
    """The edges left when nodes without a way in or without a way out are removed over and over.

    Every cycle survives; chains that lead into or out of one nearly all go, which spares the walk their pairs.
    """
    core = _cut(edges)
    left, before = core.count(), None
    while left != before:
        entered = core.select(F.col("dst").alias("src")).distinct()
        leaving = core.select(F.col("src").alias("dst")).distinct()
        core = _cut(core.join(entered, "src", "left_semi").join(leaving, "dst", "left_semi").select("src", "dst"))
        left, before = core.count(), left
    return core


def dependency_cycles(flow_inputs: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Datasets that can reach themselves, with the least cycle length."""
    reach = closure(_cycle_core(dataset_edges(flow_inputs, flow_outputs)))
    return reach.filter(F.col("root") == F.col("node")).select(
        F.col("root").alias("data_id"), F.col("depth").cast("int").alias("cycle_length")
    )


def dataset_graph_components(flow_inputs: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Connected groups of flows and datasets, ignoring direction; labelled by their smallest data_id.

    Label propagation on the bipartite graph with pointer jumping: a flow takes
    the smallest label of its datasets, a dataset the smallest of its own and
    its flows', and then the label of its label (every label is a dataset of
    the same group), which halves long chains each round.  Each round is a few
    grouped minimums (partial aggregates) and one self-join of the labels; the
    walk stops when no label moves, after a number of rounds that grows with
    the logarithm of the largest group's diameter rather than the diameter.
    """
    links = flow_inputs.select("flow_id", "data_id").unionByName(flow_outputs.select("flow_id", "data_id")).distinct()
    links = _cut(links)
    labels = _cut(links.select("data_id").distinct().withColumn("label", F.col("data_id")))
    while True:
        flow_label = links.join(labels, "data_id").groupBy("flow_id").agg(F.min("label").alias("label"))
        pushed = links.join(flow_label, "flow_id").groupBy("data_id").agg(F.min("label").alias("pushed"))
        step = labels.join(pushed, "data_id", "left").select(
            "data_id", "label", F.least("label", F.coalesce("pushed", "label")).alias("new")
        )
        hop = step.select(F.col("data_id").alias("_via"), F.col("new").alias("_via_label"))
        jumped = step.join(hop, step["new"] == hop["_via"], "left").select(
            "data_id", F.least("new", F.coalesce("_via_label", "new")).alias("new"), "label",
        )
        moved = _cut(jumped.select("data_id", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("_moved")))
        labels = moved.select("data_id", "label")
        if moved.filter("_moved").isEmpty():
            break
    flow_label = links.join(labels, "data_id").groupBy("flow_id").agg(F.min("label").alias("label"))
    nodes = labels.select(F.col("data_id").alias("node_id"), F.lit("dataset").alias("kind"), "label").unionByName(
        flow_label.select(F.col("flow_id").alias("node_id"), F.lit("flow").alias("kind"), "label")
    )
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "label").select("node_id", "kind", F.col("label").alias("component"), "size")


def impact_of_changes(flow_inputs: DataFrame, flow_outputs: DataFrame, changed: DataFrame) -> DataFrame:
    """Flows that must eventually rerun because ``changed`` datasets changed, with least depth and roots.

    Layered walk over flows: layer 1 reads a changed dataset; layer k+1 reads an
    output of a layer-k flow and was not reached before.  A flow's roots are the
    changed datasets of its layer-(k-1) predecessors (or its own changed inputs
    at layer 1): exactly those reaching it at its least depth.  The walk goes
    through the datasets in between, each once per root, so the producers of a
    widely used dataset never meet all of its readers.
    """
    reads = _cut(flow_inputs.select("flow_id", "data_id").distinct())
    writes = _cut(flow_outputs.select("flow_id", "data_id").distinct())
    touched = changed.select("data_id").distinct().withColumn("root", F.col("data_id"))
    depth, reached, frontier = 0, None, None
    while frontier is None or not frontier.isEmpty():
        depth += 1
        step = touched.join(reads, "data_id").select("flow_id", "root").distinct()
        if reached is not None:
            step = step.join(reached.select("flow_id").distinct(), "flow_id", "left_anti")
        frontier = _cut(step.withColumn("depth", F.lit(depth)))
        reached = frontier if reached is None else reached.unionByName(frontier)
        touched = frontier.join(writes, "flow_id").select("data_id", "root").distinct()
    return reached.groupBy("flow_id", "depth").agg(F.array_sort(F.collect_list("root")).alias("changed_roots")).select(
        "flow_id", "depth", "changed_roots"
    )


def version_node(data_id: Column, version: Column) -> Column:
    return F.struct(data_id.alias("data_id"), version.alias("version"))


def trace_upstream_versions(lineage: DataFrame) -> DataFrame:
    """All version ancestors of every output version, with least depth, through run lineage.

    ``lineage`` is the one-hop edge table (see ``version_lineage``); only
    inputs that resolved to a stored version contribute edges.
    """
    lineage = _cut(lineage.select("in_found", "in_data_id", "in_version", "out_data_id", "out_version"))
    edges = lineage.filter(F.col("in_found") & F.col("in_data_id").isNotNull() & F.col("in_version").isNotNull())
    rev = edges.select(
        version_node(F.col("out_data_id"), F.col("out_version")).alias("src"),
        version_node(F.col("in_data_id"), F.col("in_version")).alias("dst"),
    ).filter(F.col("src.version").isNotNull())
    targets = lineage.filter(F.col("out_version").isNotNull()).select(
        version_node(F.col("out_data_id"), F.col("out_version")).alias("root")
    )
    reach = closure(rev, seeds=targets)
    return reach.select(
        F.col("root.data_id").alias("data_id"), F.col("root.version").alias("version"),
        F.col("node.data_id").alias("anc_data_id"), F.col("node.version").alias("anc_version"),
        F.col("depth").cast("int"),
    )


def outdated_versions(lineage: DataFrame, versions: DataFrame) -> DataFrame:
    """Each version that rests on replaced ones: how near the nearest is, and which is furthest behind its dataset's newest.

    ``lineage`` is the one-hop edge table (see ``version_lineage``); its outputs count as versions too.  Every version
    carries two figures: the least depth of a replaced ancestor, and the ancestor furthest behind (ties: the lowest
    data_id).  Both are minimums, so a round only hands on what has just improved, from inputs to outputs, and the
    walk ends when nothing improves, on cycles as well.  It holds one row per version, never all pairs of ancestors.
    """
    lineage = _cut(lineage.select("in_found", "in_data_id", "in_version", "out_data_id", "out_version"))
    made = lineage.where("out_version IS NOT NULL").select(F.col("out_data_id").alias("data_id"), F.col("out_version").alias("version"))
    newest = _cut(versions.select("data_id", "version").unionByName(made).groupBy("data_id").agg(F.max("version").alias("newest")))
    edges = _cut(lineage.where("in_found AND in_data_id IS NOT NULL AND in_version IS NOT NULL AND out_version IS NOT NULL").select(
        version_node(F.col("in_data_id"), F.col("in_version")).alias("src"),
        version_node(F.col("out_data_id"), F.col("out_version")).alias("dst"),
    ).distinct())
    inputs = edges.select("src").distinct().join(newest, F.col("src.data_id") == F.col("data_id"))
    # what a replaced version hands on about itself, as an ancestor of depth 1
    stalest = F.struct((F.col("src.version") - F.col("newest")).alias("behind"), "src.data_id", "src.version")
    frontier = _cut(inputs.where(F.col("src.version") < F.col("newest")).select(
        F.col("src").alias("node"), F.lit(0).alias("depth"), stalest.alias("stalest")))
    known = None
    while not frontier.isEmpty():
        offered = frontier.join(edges, F.col("node") == F.col("src")).groupBy(F.col("dst").alias("node")).agg(
            (F.min("depth") + 1).alias("depth"), F.min("stalest").alias("stalest"))
        if known is None:
            known = frontier = _cut(offered)
            continue
        before = known.select("node", F.col("depth").alias("_depth"), F.col("stalest").alias("_stalest"))
        met = offered.join(before, "node", "left").select(
            "node", F.least("depth", "_depth").alias("depth"), F.least("stalest", "_stalest").alias("stalest"), "_depth", "_stalest")
        frontier = _cut(met.where(
            "_depth IS NULL OR depth < _depth OR stalest < _stalest").select("node", "depth", "stalest"))
        known = _cut(known.join(frontier.select("node"), "node", "left_anti").unionByName(frontier))
    if known is None:
        known = frontier
    return known.select("node.*", "depth", "stalest").join(newest, "data_id").select(
        "data_id", "version", (F.col("version") == F.col("newest")).alias("is_newest"), "depth",
        F.col("stalest.data_id").alias("stalest_data_id"), F.col("stalest.version").alias("stalest_version"),
        (-F.col("stalest.behind")).alias("versions_behind"),
    )


DATASET_REACHABILITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT i.data_id AS src, o.data_id AS dst FROM flow_inputs i JOIN flow_outputs o USING (flow_id)),
walk(source_id, target_id, depth) USING KEY (source_id, target_id) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.source_id, e.dst, min(w.depth + 1) FROM walk w JOIN e ON e.src = w.target_id
  LEFT JOIN recurring.walk r ON r.source_id = w.source_id AND r.target_id = e.dst
  WHERE r.depth IS NULL OR r.depth > w.depth + 1
  GROUP BY w.source_id, e.dst)
SELECT source_id, target_id, CAST(depth AS INT) AS depth FROM walk
"""

UPSTREAM_SOURCES_SQL = f"""
SELECT r.target_id AS data_id, r.source_id, r.depth FROM ({DATASET_REACHABILITY_SQL}) r
JOIN datasets d ON d.data_id = r.source_id WHERE d.url IS NOT NULL AND r.source_id <> r.target_id
"""

DEPENDENCY_CYCLES_SQL = f"""
SELECT source_id AS data_id, depth AS cycle_length FROM ({DATASET_REACHABILITY_SQL}) WHERE source_id = target_id
"""


def dataset_blast_radius(flow_inputs: DataFrame, flow_outputs: DataFrame) -> DataFrame:
    """Per dataset that some flow reads: how many datasets and flows lie downstream, and how deep.

    A change to the dataset re-triggers every flow that reads it or anything
    downstream of it.  Built on the reachability walk; the counts are partial
    aggregates per source dataset.
    """
    reach = closure(dataset_edges(flow_inputs, flow_outputs))
    reads = flow_inputs.select("data_id", "flow_id").distinct()
    per_ds = reach.groupBy(F.col("root").alias("data_id")).agg(
        F.count(F.lit(1)).alias("downstream_datasets"), F.max("depth").cast("int").alias("max_depth")
    )
    # flows reached: readers of the dataset itself or of any dataset downstream of it
    touched = reach.select(F.col("root").alias("data_id"), F.col("node").alias("via")).unionByName(
        reads.select("data_id", F.col("data_id").alias("via")).distinct()
    )
    flows = touched.join(reads.withColumnRenamed("data_id", "via"), "via").select("data_id", "flow_id").distinct()
    per_flow = flows.groupBy("data_id").agg(F.count(F.lit(1)).alias("downstream_flows"))
    return per_flow.join(per_ds, "data_id", "left").select(
        "data_id", F.coalesce("downstream_datasets", F.lit(0)).cast("bigint").alias("downstream_datasets"),
        "downstream_flows", F.coalesce("max_depth", F.lit(0)).alias("max_depth"),
    )
