"""Join per-document findings back to the corpus, using a Bloom filter to reduce the shuffle.

Findings that are too large to broadcast need a shuffle join, and documents are much larger than
their findings. A size-bounded blocked Bloom filter (Putze et al., 2007) of the findings' keys is
broadcast instead, and only the documents that pass it are shuffled. The filter has no false
negatives, and the join resolves the few false positives.
"""

import math
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.operators.joins import Lookup
from returnrisk.operators.staging import checkpoint

# The Bloom filter is a table of 64-bit words (24 MiB at most); each key sets three bits in one word.
MAX_SIEVE_WORDS = 1 << 20
# The false positive rate is about 1% at the target load and about 50% at the maximum load.
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32


def join_findings(
    docs: DataFrame,
    findings: Lookup,
    how: Literal["left", "inner", "semi", "anti"] = "left",
) -> DataFrame:
    """Join documents to findings on ``row_key``. Input size affects the plan, never the result.

    ``docs`` must be deterministic, returning the same rows on every read as a stored table does.
    """
    num_keys = 0 if findings.is_small else findings.table.count()
    if not 0 < num_keys <= MAX_SIEVE_WORDS * MAX_KEYS_PER_WORD:
        return findings.join_to(docs, ["row_key"], how=how)
    num_words = min(math.ceil(num_keys / KEYS_PER_WORD), MAX_SIEVE_WORDS)
    candidate_docs, unmatched_docs = _prefilter_documents(
        docs, findings.table, num_words
    )
    joined = findings.join_to(candidate_docs, ["row_key"], key_source=docs, how=how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched_docs, allowMissingColumns=True)


def _prefilter_documents(
    docs: DataFrame, findings: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches using a Bloom filter."""
    word_index = F.pmod(F.xxhash64("row_key"), F.lit(num_words))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(row_key, {n}) & 63)" for n in range(3))
    )
    bloom_filter = checkpoint(
        findings.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    # Use a left join plus a filter. With an inner join, the optimizer would push a later semi or
    # anti join, and its shuffle, below the Bloom filter probe.
    probed = docs.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).select(docs.columns), probed.filter(
        ~might_match
    ).select(docs.columns)
