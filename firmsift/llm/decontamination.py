"""Detect documents that contain a benchmark item, verbatim or paraphrased, using latent semantic retrieval.

Documents are split into overlapping passages. Passages close to an item in the latent space of all passages' TF-IDF
vectors become candidates, which are verified using the word-level longest common subsequence and the item's answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmsift.llm.arrays import (
    parent_indices,
    batch_slices,
    concat_ranges,
    segment_sums,
)
from firmsift.llm.latent import (
    Passages,
    TfidfVectorizer,
    fit_latent_basis,
    count_passage_frequencies,
)
from firmsift.llm.tasks import rebatch_by_bytes, sanitize_utf8, text_udf
from firmsift.llm.words import Words, split_words
from firmsift.sources.scratch import stage_to_parquet, stage_with_cleanup

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
    | {"cosine": pa.float64(), "word_offset": pa.int64()}
)
_DEFAULT_ANSWER_WORDS = 5
_QUOTE_MARGIN = 0.7
# A term in more than this fraction of passages is uninformative. The fraction is smoothed with a prior of this many
# extra passages without the term, because a handful of documents cannot show that a word is common.
_COMMON_SHARE, _PRIOR_PASSAGES = 0.01, 10_000
_CELLS_PER_BATCH = 1 << 20
# Matches one character of a script written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a document to an item. Items are split into parts of 2 * `passage_words`, 50% overlap.

    A passage is a candidate for a part if their cosine similarity is at least `min_cosine`. It matches if its context
    shares a subsequence covering `min_overlap` of the part's words, and at least `min_shared_words` or the whole part.
    If the item's answer appears verbatim nearby, `min_overlap_with_answer` is enough. A shared run of
    `min_quoted_words` consecutive words is also a match.

    An item shorter than `min_reworded_words` must be quoted in full, and its cosine threshold is lowered to admit any
    such quote. An item shorter than `min_embedded_words`, such as 'yes', is too common and must equal the whole text.
    """

    passage_words: int = 32
    rank: int = 256
    min_cosine: float = 0.2
    min_overlap: float = 0.6
    min_shared_words: int = 12
    min_overlap_with_answer: float = 0.5
    min_quoted_words: int = 13
    min_reworded_words: int = 8
    min_embedded_words: int = 4


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Return each row's `doc_id`, whether its `text` is `contaminated`, and its `matches` sorted by `item_id`.

    A match contains an item's best `overlap`, a `has_answer` flag, and the passage's `cosine` and `word_offset`.
    `benchmark` has `item_id`, `text` and an optional `answer`, which defaults to the last words of the item.
    Words are case-insensitive runs of letters and digits, or single characters in scripts without spaces. The benchmark
    is sent to the executors in blocks of about `block_bytes`. Each block costs one scan of the documents, which are not
    shuffled, and one SVD of bounded size. Only its matches are retained.

    Null and empty texts never match on either side, long texts are searched in full, and items are deduplicated.
    Rows with the same `doc_id`, including null, share their matches; ties between passages go to the last one.
    An empty benchmark marks every row as clean, and empty input returns no rows. Other columns are ignored.
    """
    answer = sanitize_utf8("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        sanitize_utf8("text").alias("text"),
        answer.alias("answer"),
    )
    items = items.distinct()
    n_bytes = items.selectExpr(
        "sum(octet_length(text) + octet_length(answer) + 8)"
    ).first()[0]
    n_blocks = -(-(n_bytes or 0) // block_bytes)

    match_dfs = [documents.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())]
    for block_index in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_index
        ).toArrow()
        encoded_block = _BenchmarkBlock(
            block.sort_by([(name, "ascending") for name in items.columns]), criteria
        )
        if len(encoded_block.parts.text):
            match_dfs.append(
                stage_with_cleanup(
                    partial(_search_block, documents, encoded_block, criteria)
                )
            )

    best_evidence = F.max(
        F.struct("overlap", "has_answer", "cosine", "word_offset")
    ).alias("best")
    best_matches = (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_evidence)
    )
    matches = F.sort_array(F.collect_list(F.struct("item_id", "best.*"))).alias(
        "matches"
    )
    matches_by_doc = best_matches.groupBy(F.col("doc_id").alias("matched_id")).agg(
        matches
    )
    joined = documents.select("doc_id").join(
        matches_by_doc, F.equal_null("doc_id", "matched_id"), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        hits = unmatched & mask
        unmatched = (unmatched + hits | unmatched - hits) & full_mask
    return len(pattern) - unmatched.bit_count()


class _BenchmarkBlock:
    """A block of benchmark items, dictionary-encoded with the block's own vocabulary."""

    def __init__(self, block: pa.Table, criteria: MatchCriteria) -> None:
        texts, answers = (block[name].combine_chunks() for name in ("text", "answer"))
        words = _words(pa.concat_arrays([texts, answers]))
        self.ids = block["item_id"].to_pylist()
        self.vocabulary = words.distinct
        encoded = np.split(words.codes.astype(np.int32), words.offsets[1:-1])
        self.answers = [
            answer if len(answer) else text[-_DEFAULT_ANSWER_WORDS:]
            for text, answer in zip(encoded, encoded[len(block) :])
        ]
        self.parts = Passages.cut(
            self.code(texts), 2 * criteria.passage_words, criteria.passage_words
        )

    def code(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed 32-bit term IDs, one per word, with -1 for out-of-vocabulary words."""
        words = _words(texts)
        term_ids = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        return pa.array(
            [
                text_terms.tobytes()
                for text_terms in np.split(term_ids, words.offsets[1:-1])
            ],
            pa.binary(),
        )

    def compare(
        self, part: int, text: np.ndarray, start: int, criteria: MatchCriteria
    ) -> tuple[float, bool] | None:
        """Compare a part with a passage's context. Return `(overlap, has_answer)`, or None if they do not match."""
        item = self.parts.text[part]
        words = self.parts.terms[self.parts.starts[part] : self.parts.ends[part]]

        def get_context(margin: int) -> np.ndarray:
            return text[
                max(0, start - margin) : start + criteria.passage_words + margin
            ]

        pattern = words.tolist()
        context = get_context(len(words)).tolist()
        ngram_size = criteria.min_quoted_words
        if len(words) < criteria.min_reworded_words:
            is_eligible = len(words) >= criteria.min_embedded_words or len(text) == len(
                words
            )
            if not is_eligible or tuple(pattern) not in _ngrams(context, len(words)):
                return None
        n_shared = lcs_length(pattern, context)
        overlap = n_shared / len(words)
        is_quoted = n_shared >= ngram_size and bool(
            _ngrams(pattern, ngram_size) & _ngrams(context, ngram_size)
        )
        if not is_quoted and overlap < min(
            criteria.min_overlap, criteria.min_overlap_with_answer
        ):
            return None
        answer = self.answers[item]
        answer_context = get_context(
            self.parts.bounds[item + 1] - self.parts.bounds[item] + len(answer)
        )
        candidate_starts = np.flatnonzero(answer_context == answer[0])
        has_answer = any(
            np.array_equal(answer_context[i : i + len(answer)], answer)
            for i in candidate_starts
        )
        is_near_duplicate = overlap >= criteria.min_overlap and n_shared >= min(
            criteria.min_shared_words, len(words)
        )
        is_paraphrase = has_answer and overlap >= criteria.min_overlap_with_answer
        return (
            (overlap, has_answer)
            if is_near_duplicate or is_paraphrase or is_quoted
            else None
        )


def _words(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))


def _search_block(
    documents: DataFrame, items: _BenchmarkBlock, criteria: MatchCriteria
) -> DataFrame:
    """Find the matches for one block. Texts are scanned once; later passes read their much smaller encoded form."""
    corpus = stage_to_parquet(
        documents.select(
            F.col("doc_id").cast("bigint"),
            text_udf(items.code, "binary").alias("terms"),
        )
    )
    frequencies, n_passages = count_passage_frequencies(
        corpus, len(items.vocabulary), criteria.passage_words
    )
    weighting = _build_term_weights(
        items.parts, (frequencies + 1) / (n_passages + _PRIOR_PASSAGES)
    )

    # Give the parts the same total weight as the corpus, or the latent space would capture only broad corpus topics.
    part_vectors = weighting.vectors(items.parts)
    weight = np.float32(np.sqrt(max(1, n_passages / len(items.parts.text))))
    weighted_vectors = part_vectors._replace(values=part_vectors.values * weight)
    basis = fit_latent_basis(
        corpus, weighting, criteria.passage_words, weighted_vectors, criteria.rank
    )
    # Projection reduces a part's norm, so rescale to keep its cosine similarity with itself at 1.
    projected = part_vectors.folded().times(basis)
    queries = projected / np.maximum((projected**2).sum(axis=1, keepdims=True), 1e-6)
    # A quote's cosine is its norm divided by its passage's norm, which is largest when every word has the maximum IDF.
    norms = np.sqrt(
        segment_sums(weighting.idf[part_vectors.columns] ** 2, part_vectors.offsets)
    )
    quote_cosines = norms / (
        np.log(n_passages + _PRIOR_PASSAGES) * np.sqrt(criteria.passage_words)
    )
    is_short = items.parts.ends - items.parts.starts < criteria.min_reworded_words
    min_cosines = np.minimum(
        criteria.min_cosine, np.where(is_short, _QUOTE_MARGIN * quote_cosines, 1)
    ).astype(np.float32)
    match_fn = partial(
        _match_batches, items, weighting, basis, queries, min_cosines, criteria
    )
    return corpus.mapInArrow(match_fn, from_arrow_schema(_MATCH_SCHEMA))


def _build_term_weights(parts: Passages, doc_freqs: np.ndarray) -> TfidfVectorizer:
    """Build IDF weights that ignore terms common in the corpus or benchmark, except the rarer half of each part."""
    offsets, terms, _ = parts.counts(np.ones(len(doc_freqs), bool))
    doc_freqs = np.maximum(
        doc_freqs,
        (np.bincount(terms, minlength=len(doc_freqs)) - 1)
        / (len(parts.text) + _PRIOR_PASSAGES),
    )
    idf = -np.log(doc_freqs)
    is_used = doc_freqs <= _COMMON_SHARE
    rarest_first = terms[np.lexsort((doc_freqs[terms], parent_indices(offsets)))]
    is_used[rarest_first[concat_ranges(offsets[:-1], -(-np.diff(offsets) // 2))]] = True
    return TfidfVectorizer(idf * is_used, float(np.median(idf[is_used])))


def _match_batches(
    items: _BenchmarkBlock,
    weighting: TfidfVectorizer,
    basis: np.ndarray,
    queries: np.ndarray,
    min_cosines: np.ndarray,
    criteria: MatchCriteria,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    part_vectors = weighting.vectors(items.parts)
    for batch in rebatch_by_bytes(batches, "terms"):
        passages = Passages.cut(
            batch["terms"], criteria.passage_words, max(1, criteria.passage_words // 2)
        )
        vectors = weighting.vectors(passages)
        doc_ids = batch["doc_id"].to_pylist()
        rows = []
        # Prune passages by the norm of their in-vocabulary component, which is an upper bound on the cosine.
        candidates = np.flatnonzero(
            segment_sums(vectors.values**2, vectors.offsets) >= min_cosines.min() ** 2
        )
        for chunk in batch_slices(
            np.full(len(candidates), max(queries.shape)), _CELLS_PER_BATCH
        ):
            cosines = vectors.rows(candidates[chunk]).folded().times(basis) @ queries.T
            pairs = np.array(
                np.divmod(np.flatnonzero(cosines >= min_cosines), len(queries))
            )
            # With many items some pairs are similar by chance; use the full vectors to drop these false positives.
            full_cosines = vectors.rows(candidates[chunk][pairs[0]]).row_products(
                part_vectors.rows(pairs[1])
            )
            for row, part in pairs.T[2 * full_cosines >= min_cosines[pairs[1]]]:
                passage = candidates[chunk][row]
                doc_start, doc_end = passages.bounds[
                    passages.text[passage] : passages.text[passage] + 2
                ]
                start = passages.starts[passage] - doc_start
                if evidence := items.compare(
                    part, passages.terms[doc_start:doc_end], start, criteria
                ):
                    ids = (
                        doc_ids[passages.text[passage]],
                        items.ids[items.parts.text[part]],
                    )
                    rows.append(
                        (
                            *ids,
                            *evidence,
                            round(min(float(cosines[row, part]), 1.0), 3),
                            start,
                        )
                    )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_MATCH_SCHEMA)))
