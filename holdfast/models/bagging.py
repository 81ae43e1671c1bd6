"""Random forest sampling: split thresholds, bootstrap counts, and per-node feature subsets.

These match ``RandomForestClassifier``, so a given seed produces the same forest in either implementation. PySpark
does not expose them, so the thresholds and counts are fetched from that classifier's helpers in the JVM.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

_INT, _LONG = 2**32 - 1, 2**64 - 1


def build_bagged_rows(
    train_df: DataFrame, classifier: RandomForestClassifier
) -> tuple[DataFrame, list[list[float]]]:
    """Return the bagged training rows and the split thresholds for each feature.

    Each row has a ``label``, ``bins`` (bin index per feature) and ``draws`` (bootstrap count per tree).
    """
    spark = train_df.sparkSession
    num_trees = classifier.getNumTrees()
    seed = classifier.getSeed()
    jvm = spark._jvm
    ml = jvm.org.apache.spark.ml
    tree_impl = jvm.org.apache.spark.ml.tree.impl
    classifier._transfer_params_to_java()
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Classification"
    )
    strategy.setMaxBins(classifier.getMaxBins())

    instances = _get_scala_object(ml.util, "DatasetUtils").extractInstances(
        classifier._java_obj, train_df._jdf, jvm.scala.Some(2)
    )
    metadata = _get_scala_object(tree_impl, "DecisionTreeMetadata").buildMetadata(
        instances, strategy, num_trees, "all"
    )
    splits = _get_scala_object(tree_impl, "RandomForest").findSplits(
        instances, metadata, seed
    )
    binned_rdd = _get_scala_object(tree_impl, "TreePoint").convertToTreeRDD(
        instances, splits, metadata
    )
    bagged_point = _get_scala_object(tree_impl, "BaggedPoint")
    default_weight_fn = getattr(bagged_point, "convertToBaggedRDD$default$5")()
    bagged_rdd = bagged_point.convertToBaggedRDD(
        binned_rdd, 1.0, num_trees, True, default_weight_fn, seed
    )

    bagged_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, _bagged_columns(jvm)).toDF(),
        spark,
    )
    columns = (
        "int(datum.label) AS label",
        "datum.binnedFeatures AS bins",
        "subsampleCounts AS draws",
    )
    return bagged_df.selectExpr(*columns), [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def sample_feature_subsets(
    num_features: int, subset_size: int, seed: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of ``subset_size`` feature indices for each successive node."""
    for node_seed in _generate_node_seeds(seed):
        subset = list(range(subset_size))
        for feature_index, uniform in zip(
            range(subset_size, num_features), _generate_uniforms(node_seed)
        ):
            replacement_index = int(uniform * (feature_index + 1))
            if replacement_index < subset_size:
                subset[replacement_index] = feature_index
        yield subset


def get_tree_split_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return the order in which ``trees`` split a level's nodes. Child nodes get feature subsets in reverse order."""
    tree_indices = (
        spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(trees), 0))
        .keysIterator()
        .mkString(" ")
    )
    return [int(tree_index) for tree_index in tree_indices.split()]


def _get_scala_object(package, name: str):
    return getattr(getattr(package, f"{name}$"), "MODULE$")


def _bagged_columns(jvm):
    sql = jvm.org.apache.spark.sql
    scala_none = jvm.scala.Option.empty()

    def build_encoder(encoder_type: str, *args):
        return getattr(sql.catalyst.encoders, f"AgnosticEncoders${encoder_type}")(*args)

    def build_product_encoder(class_name: str, **fields):
        java_class = getattr(
            jvm.org.apache.spark.ml.tree.impl, class_name
        )._java_lang_class
        field_defaults = False, sql.types.Metadata.empty(), scala_none, scala_none
        encoder_fields = jvm.PythonUtils.toSeq(
            [
                build_encoder("EncoderField", *field, *field_defaults)
                for field in fields.items()
            ]
        )
        return build_encoder(
            "ProductEncoder",
            jvm.scala.reflect.ClassTag.apply(java_class),
            encoder_fields,
            scala_none,
        )

    int_array_encoder = build_encoder("ArrayEncoder", sql.Encoders.scalaInt(), False)
    point_encoder = build_product_encoder(
        "TreePoint", label=sql.Encoders.scalaDouble(), binnedFeatures=int_array_encoder
    )
    return build_product_encoder(
        "BaggedPoint", datum=point_encoder, subsampleCounts=int_array_encoder
    )


def _generate_node_seeds(seed: int) -> Iterator[int]:
    """Yield the longs generated by ``java.util.Random``. Calling the JVM for every node would take seconds."""
    multiplier = 0x5DEECE66D
    state = seed ^ multiplier
    while True:
        prev_state = (state * multiplier + 11) % 2**48
        state = (prev_state * multiplier + 11) % 2**48
        yield (((prev_state >> 16) - (state >> 47) << 32) + (state >> 16)) & _LONG


def _generate_uniforms(seed: int) -> Iterator[float]:
    """Yield the uniform random values that Spark's ``rand(seed)`` produces in the first partition."""
    words = struct.unpack("<2I", seed.to_bytes(8, "big"))
    low_bits = _murmur_hash(words, 0x3C074A61)
    state = _murmur_hash(words, low_bits) << 32 | low_bits
    while True:
        value = 0
        for bits in (26, 27):
            state ^= state << 21 & _LONG
            state ^= state >> 35
            state ^= state << 4 & _LONG
            value = value << bits | state % 2**bits
        yield value / 2**53


def _murmur_hash(words: tuple[int, ...], state: int) -> int:
    for word in words:
        word = word * 0xCC9E2D51 & _INT
        state ^= (word << 15 | word >> 17) * 0x1B873593 & _INT
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _INT
    state ^= 4 * len(words)
    state = (state ^ state >> 16) * 0x85EBCA6B & _INT
    state = (state ^ state >> 13) * 0xC2B2AE35 & _INT
    return state ^ state >> 16
