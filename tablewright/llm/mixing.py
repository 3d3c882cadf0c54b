"""Mix data sources according to target weights, using only built-in Spark functions.

Each source gets a word budget and is repeated for as many full epochs as fit. The remainder is filled
by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is
an exponential variate divided by its quality, and documents are selected in key order until the budget is met.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.columns import null_to_empty, get_unused_column_name, word_count
from tablewright.llm.execution import checkpoint_and_clean_shuffle, repartition_if_small
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import (
    number_rows,
    with_running_aggregate,
    sort_into_blocks,
)

_MIN_QUALITY = 1e-6


def prose_share(text: Column) -> Column:
    """Return the fraction of characters that are letters or whitespace, as a simple quality score."""
    return F.try_divide(
        F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text)
    )


@dataclass(frozen=True)
class Mixture:
    """A specification for mixing the sources of a corpus. Sizes are measured in words.

    Null is treated as a regular source. A null or empty text has no words: it is repeated with its source
    and uses no budget. Documents are never split, so a source misses its target by at most half a
    document. Rows with the same id, text and quality get the same sampling key and are selected or
    skipped together. Empty input returns no rows. The result is deterministic given the rows and the seed.

    Attributes:
        weights: A mapping from source to weight, where omitted sources get 0; or a sequence of weights
            assigned round-robin to the sources in code point order (nulls last).
        budget: Size of the mixture, as a multiple of the corpus size.
        max_epochs: Caps each source's target at this multiple of its size. The excess is redistributed
            among the other sources by weight.
        quality: A column of sampling weights, or a function that derives one from the text. Documents
            whose quality is null, NaN or non-positive are the least likely to be sampled.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 3.0
    quality: str | Callable[[Column], Column] = prose_share
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` (in words), ``copies`` and ``source``."""
        keyed_docs = self._drawn(docs)
        with_quotas = lookup_join(
            keyed_docs, self._quotas(keyed_docs), "pool", spread_by=["draw"]
        )
        copies = _compute_copy_count(F.col("quota"), F.col("draw"))
        return with_quotas.select(
            F.col("id").alias(self.id_column),
            "size",
            "quota.source_size",
            "quota.target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, unchanged, as many times as ``plan`` specifies.

        Only one quota per source is joined back, so the texts are not shuffled unless there are too
        many sources to broadcast.
        """
        join_key, quota_column, copy_column = (
            get_unused_column_name(docs, name) for name in ("_pool", "_quota", "_copy")
        )
        keyed_docs = self._drawn(docs)
        with_quotas = lookup_join(
            docs.withColumn(join_key, self._pool()),
            self._quotas(keyed_docs).toDF(join_key, quota_column),
            join_key,
            spread_by=[self.id_column],
            keys_like=keyed_docs.select(F.col("pool").alias(join_key)),
        )
        repeats = F.array_repeat(
            F.lit(True),
            _compute_copy_count(F.col(quota_column), self._draw()).cast("int"),
        )
        return with_quotas.withColumn(copy_column, F.explode(repeats)).drop(
            join_key, quota_column, copy_column
        )

    def _pool(self) -> Column:
        """Encode the source as a non-null join key that sorts the null source last."""
        return F.coalesce(
            F.concat(F.lit("="), F.col(self.source_column).cast("string")),
            F.lit("null"),
        )

    def _draw(self) -> Column:
        text = null_to_empty(self.text_column)
        quality = (
            F.col(self.quality) if isinstance(self.quality, str) else self.quality(text)
        )
        weight = F.greatest(
            F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), self.id_column, text), 12)
            + 0.5
        ) / (1 << 52)
        return -F.log(uniform) / weight

    def _drawn(self, docs: DataFrame) -> DataFrame:
        columns = (
            self.id_column,
            self.source_column,
            self._pool(),
            word_count(self.text_column),
            self._draw(),
        )
        return checkpoint_and_clean_shuffle(
            repartition_if_small(docs)
            .select(*columns)
            .toDF("id", "source", "pool", "size", "draw")
        )

    def _weighted_sources(self, keyed_docs: DataFrame) -> DataFrame:
        sources = keyed_docs.groupBy("pool").agg(F.sum("size").alias("source_size"))
        if isinstance(self.weights, Mapping):
            source_keys = [
                "null" if source is None else f"={source}" for source in self.weights
            ]
            weight_map = F.map_from_arrays(
                F.lit(source_keys),
                F.lit([float(weight) for weight in self.weights.values()]),
            )
            return checkpoint_and_clean_shuffle(sources).withColumn(
                "weight", F.coalesce(F.try_element_at(weight_map, "pool"), F.lit(0.0))
            )
        weight_array = F.lit([float(weight) for weight in self.weights])
        ranked = number_rows(sources, ["pool"], "rank", start=0)
        return ranked.withColumn(
            "weight", weight_array[(F.col("rank") % len(self.weights)).cast("int")]
        )

    def _targets(self, keyed_docs: DataFrame) -> DataFrame:
        """Compute source targets by water-filling: raise words per unit weight until uncapped sources use up the budget."""
        sources = self._weighted_sources(keyed_docs)
        cap = F.col("source_size") * float(self.max_epochs)
        weight = F.col("weight")
        level, prev_num_capped = 0.0, -1
        while True:
            is_capped = (weight > 0) & (cap <= weight * level)
            remaining_budget = F.sum("source_size") * float(self.budget) - F.sum(
                F.when(is_capped, cap).otherwise(0.0)
            )
            uncapped_weight = F.sum(F.when(~is_capped, weight))
            num_capped, next_level = sources.agg(
                F.count_if(is_capped), F.try_divide(remaining_budget, uncapped_weight)
            ).first()
            if next_level is None or num_capped == prev_num_capped:
                return sources.select(
                    "pool", "source_size", F.least(cap, weight * level).alias("target")
                )
            level = max(level, next_level)
            prev_num_capped = num_capped

    def _quotas(self, keyed_docs: DataFrame) -> DataFrame:
        """Compute each source's number of full epochs and the inclusive sampling key cutoff for its partial epoch."""
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = self._targets(keyed_docs).withColumn("epochs", epochs)
        remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
        remainders = targets.select("pool", remaining_words.alias("left_over"))

        blocks = sort_into_blocks(
            keyed_docs.groupBy("pool", "draw").agg(F.sum("size").alias("size")),
            ["pool", "draw"],
        )
        running_totals = with_running_aggregate(
            blocks, "pool", ["draw"], F.sum, F.col("size"), "before"
        )
        fits_budget = F.coalesce("before", F.lit(0)) + F.col("size") / 2 < F.col(
            "left_over"
        )
        sampled = lookup_join(
            running_totals, remainders, "pool", spread_by=["draw"], keys_like=keyed_docs
        ).filter(fits_budget)
        cutoffs = sampled.groupBy("pool").agg(F.max("draw").alias("cutoff"))
        quota = F.struct("source_size", "target", "epochs", "cutoff").alias("quota")
        return checkpoint_and_clean_shuffle(
            targets.join(cutoffs, "pool", "left").select("pool", quota)
        )


def _compute_copy_count(quota: Column, sampling_key: Column) -> Column:
    return quota["epochs"] + F.when(sampling_key <= quota["cutoff"], 1).otherwise(0)
