"""Classifier evaluation over per-sample class scores.

``sample_scores`` holds one score vector per sample, model and test-time pass
(crop, flip or repeat); ``scores[k]`` belongs to ``class_tree.class_id`` k
and is conditional on the parent class.  Exact repeated rows are one pass.

Vector maths runs in JVM higher-order functions (``transform``,
``aggregate``, ``array_sort``); only the in-block alert smoothing walks rows
in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import materialize


def ensemble_scores(sample_scores: DataFrame) -> DataFrame:
    """Element-wise mean of each (id, model)'s distinct passes.

    A sample's passes are bounded by the test-time augmentation count, so
    they are gathered per (id, model) and averaged in one expression.
    """
    grouped = sample_scores.groupBy("id", "model").agg(
        F.array_distinct(F.collect_list(F.struct("pass", "scores"))).alias("_p")
    )
    n = F.size("_p")
    width = F.aggregate("_p", F.lit(0), lambda acc, p: F.greatest(acc, F.size(p["scores"])))
    mean = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda k: F.aggregate("_p", F.lit(0.0), lambda acc, p: acc + p["scores"][k]) / n,
    )
    return grouped.select("id", "model", n.cast("int").alias("n_passes"), mean.alias("scores"))


def argmax(scores: Column) -> Column:
    """Index of the largest score, the smallest index on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def ranked_classes(scores: Column) -> Column:
    """Array of (score, class_id) structs, best first, ties by smaller class_id."""
    pairs = F.transform(scores, lambda s, i: F.struct(s.alias("score"), i.alias("class_id")))
    return F.array_sort(
        pairs,
        lambda a, b: F.when(a["score"] > b["score"], -1)
        .when(a["score"] < b["score"], 1)
        .when(a["class_id"] < b["class_id"], -1)
        .when(a["class_id"] > b["class_id"], 1)
        .otherwise(0),
    )


def top_k_classes(ensembled: DataFrame, class_tree: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best named classes per (id, model)."""
    top = ensembled.select("id", "model", F.posexplode(F.slice(ranked_classes(F.col("scores")), 1, k)).alias("r", "c"))
    # the class tree is a fixed, small dimension table
    names = F.broadcast(class_tree.select("class_id", "name"))
    return top.select(
        "id", "model", (F.col("r") + 1).cast("int").alias("rank"), F.col("c.class_id").cast("int").alias("class_id"), F.col("c.score").alias("score")
    ).join(names, "class_id", "left").select("id", "model", "rank", "class_id", "name", "score")


def labelled_items(ensembled: DataFrame, samples: DataFrame) -> DataFrame:
    """Scored items that have a label, with the predicted class."""
    labels = samples.filter(F.col("label").isNotNull()).select("id", "label")
    return ensembled.join(labels, "id").withColumn("predicted", argmax(F.col("scores")))


def topk_accuracy(ensembled: DataFrame, samples: DataFrame, k: int = 5) -> DataFrame:
    """Top-1 and top-k accuracy per model; null when a model has no labelled items."""
    labels = samples.filter(F.col("label").isNotNull()).select("id", "label")
    items = ensembled.join(labels, "id", "left")
    top = F.transform(F.slice(ranked_classes(F.col("scores")), 1, k), lambda c: c["class_id"])
    hit1 = F.when(F.col("label").isNotNull(), (argmax(F.col("scores")) == F.col("label")).cast("double"))
    hitk = F.when(F.col("label").isNotNull(), F.array_contains(top, F.col("label")).cast("double"))
    return items.groupBy("model").agg(
        F.count("label").alias("n"), F.avg(hit1).alias("top1"), F.avg(hitk).alias("top5")
    )


def confusion_matrix(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("model", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def compare_models(labelled: DataFrame, model_a: str = "m_alpha", model_b: str = "m_beta") -> DataFrame:
    """2x2 correctness table of two models on shared labelled items and
    McNemar's statistic ``(|b - c| - 1)^2 / (b + c)``."""
    a = labelled.filter(F.col("model") == model_a).select("id", (F.col("predicted") == F.col("label")).alias("ra"))
    b = labelled.filter(F.col("model") == model_b).select("id", (F.col("predicted") == F.col("label")).alias("rb"))
    both = a.join(b, "id")
    counts = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ra") & F.col("rb")).alias("both_right"),
        F.count_if(F.col("ra") & ~F.col("rb")).alias("a_only"),
        F.count_if(~F.col("ra") & F.col("rb")).alias("b_only"),
        F.count_if(~F.col("ra") & ~F.col("rb")).alias("both_wrong"),
    )
    disagree = F.col("a_only") + F.col("b_only")
    stat = F.try_divide(F.pow(F.abs(F.col("a_only") - F.col("b_only")) - 1, 2), disagree.cast("double"))
    return counts.select("n", "both_right", "a_only", "b_only", "both_wrong", stat.alias("mcnemar"))


def loss_report(labelled: DataFrame) -> DataFrame:
    """Summed squared, absolute and smooth-L1 error of scores against one-hot labels."""
    d = F.transform("scores", lambda s, i: s - F.when(i == F.col("label"), 1.0).otherwise(0.0))
    per_item = labelled.select(
        "model",
        F.aggregate(d, F.lit(0.0), lambda acc, x: acc + x * x).alias("_sq"),
        F.aggregate(d, F.lit(0.0), lambda acc, x: acc + F.abs(x)).alias("_l1"),
        F.aggregate(
            d, F.lit(0.0), lambda acc, x: acc + F.when(F.abs(x) < 1, x * x).otherwise(2 * F.abs(x) - 1)
        ).alias("_sl1"),
    )
    return per_item.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_sq").alias("sse"),
        F.sum("_l1").alias("l1"),
        F.sum("_sl1").alias("smooth_l1"),
        (F.sum("_sq") / F.count(F.lit(1))).alias("mean_sse"),
    )


class ClassTree:
    """The label hierarchy as literal arrays for column expressions.

    The tree is a fixed dimension table (one row per class), so it is read
    once on the driver and turned into array literals: each class's parent,
    its path from the root, and its children.
    """

    def __init__(self, class_tree: DataFrame):
        rows = class_tree.select("class_id", "parent_id").collect()
        self.parent = {int(r.class_id): int(r.parent_id) for r in rows}
        self.n = max(self.parent) + 1 if self.parent else 0
        self.children = {c: sorted(k for k, p in self.parent.items() if p == c) for c in range(-1, self.n)}

    def path(self, c: int) -> list[int]:
        out = []
        seen = set()
        while c in self.parent and c not in seen:
            seen.add(c)
            out.append(c)
            c = self.parent[c]
        return out[::-1]

    def depth(self) -> int:
        return max((len(self.path(c)) for c in self.parent), default=0)

    def lit_int_arrays(self, lists) -> Column:
        return F.array(*[F.array(*[F.lit(x) for x in xs]).cast("array<int>") for xs in lists])

    def parents(self) -> Column:
        return F.array(*[F.lit(self.parent.get(c, -2)) for c in range(self.n)])


def hierarchy_predict(ensembled: DataFrame, tree: ClassTree, thresh: float = 0.5) -> DataFrame:
    """Most specific confident class: descend from the roots, each time taking
    the candidate with the largest absolute probability (product of scores
    along its path) while it is above ``thresh``."""
    paths = tree.lit_int_arrays([tree.path(c) for c in range(tree.n)])
    kids = tree.lit_int_arrays([tree.children.get(c, []) for c in range(-1, tree.n)])
    absolute = F.transform(
        F.sequence(F.lit(0), F.lit(tree.n - 1)),
        lambda c: F.aggregate(paths[c], F.lit(1.0), lambda acc, a: acc * F.col("scores")[a]),
    )
    withabs = ensembled.select("id", "model", absolute.alias("_abs"))
    state = F.struct(
        F.lit(None).cast("int").alias("cls"),
        F.lit(None).cast("double").alias("prob"),
        kids[0].alias("cands"),
        F.lit(False).alias("done"),
    )

    def step(st, _):
        best = F.aggregate(
            st["cands"],
            F.struct(F.lit(-1.0).alias("p"), F.lit(-1).alias("c")),
            lambda acc, c: F.when(
                (F.col("_abs")[c] > acc["p"]) | ((F.col("_abs")[c] == acc["p"]) & (c < acc["c"])),
                F.struct(F.col("_abs")[c].alias("p"), c.alias("c")),
            ).otherwise(acc),
        )
        go = ~st["done"] & (F.size(st["cands"]) > 0) & (best["p"] > thresh)
        return F.when(
            go,
            F.struct(
                best["c"].alias("cls"),
                best["p"].alias("prob"),
                kids[best["c"] + 1].alias("cands"),
                F.lit(False).alias("done"),
            ),
        ).otherwise(
            F.struct(st["cls"].alias("cls"), st["prob"].alias("prob"), st["cands"].alias("cands"), F.lit(True).alias("done"))
        )

    walk = F.aggregate(F.sequence(F.lit(1), F.lit(max(tree.depth(), 1))), state, step)
    return withabs.select("id", "model", walk["cls"].alias("class_id"), walk["prob"].alias("prob"))


def expand_label_hierarchy(samples: DataFrame, tree: ClassTree) -> DataFrame:
    """Hierarchical target per labelled sample: 1 for the label and its
    ancestors, 0 for the other members of a sibling group holding a 1, null
    (masked) for groups with no 1."""
    paths = tree.lit_int_arrays([tree.path(c) for c in range(tree.n)])
    parent = tree.parents()
    ones = F.try_element_at(paths, F.col("label") + 1)
    target = F.transform(
        F.sequence(F.lit(0), F.lit(tree.n - 1)),
        lambda k: F.when(F.array_contains(F.col("_ones"), k), F.lit(1)).when(
            F.exists(F.col("_ones"), lambda j: parent[j] == parent[k]), F.lit(0)
        ),
    )
    return (
        samples.filter(F.col("label").isNotNull())
        .select("id", F.coalesce(ones, F.array().cast("array<int>")).alias("_ones"))
        .select("id", target.alias("target"))
    )


def hierarchy_loss(ensembled: DataFrame, targets: DataFrame, tree: ClassTree) -> DataFrame:
    """Error of each model per group of sibling classes, without masked groups.

    ``targets`` comes from ``expand_label_hierarchy``: a group counts for a
    sample only if the label or one of its ancestors belongs to it.  The groups
    are worked out inside each row, so only sums are shuffled after the join.
    """
    score, target = (lambda k: F.get("scores", k)), (lambda k: F.get("target", k))

    def errors(parent: int, members: list[int]) -> Column:
        differences = [score(F.lit(k)) - target(F.lit(k)) for k in members]
        best = F.array_max(F.array(*(F.struct(score(F.lit(k)).alias("s"), F.lit(-k).alias("k")) for k in members)))
        return F.struct(
            F.lit(parent).alias("parent_id"),
            target(F.lit(members[0])).isNotNull().alias("counted"),
            sum((d * d for d in differences), F.lit(0.0)).alias("squared"),
            sum((F.abs(d) for d in differences), F.lit(0.0)).alias("absolute"),
            (target(-best["k"]) == 1).cast("int").alias("right"),
        )

    groups = F.array(*(errors(parent, sorted(members)) for parent, members in sorted(tree.children.items()) if members))
    return (
        ensembled.join(targets, "id")
        .select("model", F.inline(groups))
        .where("counted")
        .groupBy("model", "parent_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("squared").alias("sse"),
            F.sum("absolute").alias("l1"),
            F.avg("squared").alias("mean_sse"),
            F.avg("right").alias("accuracy"),
        )
    )


def watchlist_hits(ensembled: DataFrame, samples: DataFrame, class_tree: DataFrame, names, thresh: float = 0.01) -> DataFrame:
    """Samples where a watch-listed class scores above ``thresh``, with the best listed class."""
    listed = F.broadcast(class_tree.filter(F.col("name").isin(*names)).select("class_id"))
    scored = ensembled.select("id", F.posexplode("scores").alias("class_id", "score"))
    hits = scored.join(listed, "class_id").filter(F.col("score") > thresh)
    best = hits.groupBy("id").agg(F.max(F.struct(F.col("score"), (-F.col("class_id")).alias("nc"))).alias("b"))
    return best.join(samples.select("id", "video_id", "frame"), "id").select(
        "id", "video_id", "frame", (-F.col("b.nc")).cast("int").alias("best_class"), F.col("b.score").alias("best_score")
    )


# alert score: THREAT_WEIGHT * scores[person] + scores[animal], smoothed exponentially
THREAT_WEIGHT = 0.6
ALERT_ALPHA = 0.2
ALERT_HIGH = 0.97
ALERT_MEDIUM = 0.57

# frames per block of the smoothing, as a power of two
BLOCK_BITS = 12

LOCAL_SCHEMA = "model string, video_id string, frame int, id long, threat double, _blk long, _k long, _local double"


def threat_of(scores: str, person: int = 1, animal: int = 2) -> Column:
    """How alarming a crop is, from its class scores."""
    return THREAT_WEIGHT * F.col(scores)[person] + F.col(scores)[animal]


def _smooth_batches(batches):
    """In-block smoothing from 0, rows sorted by (model, video, block, frame, id)."""
    key = None
    s = 0.0
    k = 0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        local, index = [], []
        for own, t in zip(zip(pdf["model"].tolist(), pdf["video_id"].tolist(), pdf["_blk"].tolist()), pdf["threat"].tolist()):
            if own != key:
                key = own
                s, k = 0.0, 0
            s = ALERT_ALPHA * t + (1 - ALERT_ALPHA) * s
            local.append(s)
            index.append(k)
            k += 1
        yield pdf.assign(_k=index, _local=local)


def smooth_blocks(items: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Items (``model, video_id, frame, id, threat``) smoothed from 0 within each block of frames."""
    keys = ["model", "video_id", "_blk"]
    blocked = items.select(
        "model", "video_id", "frame", "id", "threat", F.shiftright(F.col("frame").cast("long"), block_bits).alias("_blk")
    )
    return (
        blocked.repartition(*keys)
        .sortWithinPartitions(*keys, "frame", "id")
        .mapInPandas(_smooth_batches, LOCAL_SCHEMA)
    )


def join_blocks(local: DataFrame) -> DataFrame:
    """Smoothed values and levels from blocks smoothed by themselves.

    A fold over one row per block gives the value carried into every block,
    ``carry_next = end_local + 0.8^n carry``; an item's value is its in-block
    value plus the carry decayed by its in-block position.
    """
    keep = 1 - ALERT_ALPHA
    video = ["model", "video_id"]
    ends = local.groupBy(*video, "_blk").agg(
        F.max_by("_local", "_k").alias("_end"), F.count(F.lit(1)).alias("_n")
    )
    per_video = ends.groupBy(*video).agg(F.array_sort(F.collect_list(F.struct("_blk", "_end", "_n"))).alias("_bs"))
    carries = per_video.select(
        *video,
        F.aggregate(
            "_bs",
            F.struct(F.lit(0.0).alias("c"), F.array().cast("array<struct<_blk:long,carry:double>>").alias("out")),
            lambda acc, b: F.struct(
                (b["_end"] + F.pow(F.lit(keep), b["_n"]) * acc["c"]).alias("c"),
                F.concat(acc["out"], F.array(F.struct(b["_blk"].alias("_blk"), acc["c"].alias("carry")))).alias("out"),
            ),
        )["out"].alias("_carry"),
    ).select(*video, F.inline("_carry"))
    smoothed = local.join(carries, [*video, "_blk"]).withColumn(
        "smoothed", F.col("_local") + F.col("carry") * F.pow(F.lit(keep), F.col("_k") + 1)
    )
    level = F.when(F.col("smoothed") > ALERT_HIGH, "high").when(F.col("smoothed") > ALERT_MEDIUM, "medium").otherwise("none")
    return smoothed.select("model", "video_id", "frame", "id", "threat", "smoothed", level.alias("level"))


def smoothed_alerts(
    ensembled: DataFrame, samples: DataFrame, person: int = 1, animal: int = 2, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Per video, in frame then id order, ``s = 0.2 threat + 0.8 s_prev`` from 0.

    The recurrence is linear, so blocks of frames are smoothed in parallel and
    joined afterwards.  No task ever holds more than one block of a video.
    """
    items = ensembled.join(samples.select("id", "video_id", "frame"), "id").select(
        F.lit("").alias("model"), "video_id", "frame", "id", threat_of("scores", person, animal).alias("threat")
    )
    return join_blocks(materialize(smooth_blocks(items, block_bits), "smoothed-blocks")).drop("model")


# characters that separate words when counting words for per-word perplexity
WORD_SEPARATORS = (" ", "\t", "\n", "\r")


def perplexity(token_probs: DataFrame, in_span: str | None = None) -> DataFrame:
    """Per-document and overall perplexity from per-token probabilities.

    ``token_probs`` has ``doc_id, pos, token, p`` (``token`` is the character
    predicted at ``pos``, ``p`` its model probability).  Per character:
    ``2^(-sum(log2 p) / n)``; per word: the same sum over ``1 + number of
    separator characters`` words.  With ``in_span``, only tokens whose flag
    column is true count.  The overall row has a null ``doc_id``.
    """
    rows = token_probs if in_span is None else token_probs.filter(F.col(in_span))
    # tokens are summed up by document first, so that only documents count twice
    docs = rows.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.sum(F.log2("p")).alias("_bits"),
        F.count_if(F.col("token").isin(*WORD_SEPARATORS)).alias("_seps"),
    )
    per = docs.rollup("doc_id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "_bits", "_seps")], F.count("doc_id").alias("_docs")
    )
    n_words = F.col("_seps") + F.when(F.col("doc_id").isNull(), F.col("_docs")).otherwise(F.lit(1))
    return per.select(
        "doc_id",
        "n_tokens",
        n_words.cast("long").alias("n_words"),
        F.pow(F.lit(2.0), -F.col("_bits") / F.col("n_tokens")).alias("char_perplexity"),
        F.pow(F.lit(2.0), -F.col("_bits") / n_words).alias("word_perplexity"),
    )
