"""Compression-based language identification: pick the language whose dictionary compresses best."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, struct, substring

from anaquel.functions.relational import filter_not_null
from anaquel.llm.documents import row_key
from anaquel.llm.folding import TextNormalizer
from anaquel.llm.sampling import sample_by_hash_per_group
from anaquel.llm.texts import TextFunction, as_struct, map_texts

UNDETERMINED = "und"
MIN_MARGIN = 0.01
# Texts are compressed in chunks of this many bytes. In larger chunks, matches within the text
# would dominate dictionary matches, and all languages would score about the same.
PIECE_BYTES = 4_096
# zstandard skips match search in the last bytes of its input and stores short inputs uncompressed.
# This highly compressible padding lets the dictionary take effect even on a few words.
_PADDING = bytes(32)


def fit_dictionaries(
    docs: DataFrame,
    samples_per_language: int = 400,
    sample_chars: int = 400,
    max_samples: int = 100_000,
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary for each ``lang`` from text excerpts.

    Samples ``samples_per_language`` documents per language by hash and takes the middle
    ``sample_chars`` characters of each, where headers and footers are least likely. If the total
    exceeds ``max_samples``, that limit is split evenly across languages. Rows with a null language
    or no letters are ignored.
    """
    excerpt_start = greatest(((length("text") - sample_chars) / 2).cast("int"), lit(0))
    labelled_docs = filter_not_null(docs, "lang").select("doc_id", "lang", "text")
    sample = (
        sample_by_hash_per_group(labelled_docs, "lang", row_key(), samples_per_language)
        .select(
            "place",
            "lang",
            substring("text", excerpt_start + 1, sample_chars).alias("excerpt"),
        )
        .filter(col("excerpt").rlike(r"\p{L}"))
        .orderBy("place", "lang")
        .limit(max_samples)
    )
    excerpts_by_lang: dict[str, list[str]] = {}
    for language, excerpt in dict.fromkeys(row[1:] for row in sample.collect()):
        excerpts_by_lang.setdefault(language, []).append(excerpt)
    vocabs = _extract_vocabularies(
        TextNormalizer(digits=False),
        [" ".join(excerpts) for excerpts in excerpts_by_lang.values()],
    )
    return dict(zip(excerpts_by_lang, vocabs))


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    The full text is reduced to its distinct lowercase words and compressed with each dictionary.
    The score is the fraction of bytes the best dictionary saves over the second best, or over an
    empty dictionary if there is only one language. Scores below ``min_margin`` are rejected.

    Text that is null or has no letters is labelled ``und``, scored 0 and rejected, as is all text
    when there are no dictionaries. Ties are broken alphabetically and score 0. Every row is
    returned, including duplicates and rows with a null id. Empty input yields empty output. Other
    columns are ignored.
    """
    prediction = _predict_language(dictionaries, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows that ``identify_languages`` rejects, without a shuffle; the rest are unchanged."""
    prediction = _predict_language(dictionaries, min_margin)
    scored_docs = docs.select(struct("*").alias("doc"), prediction.alias("verdict"))
    return scored_docs.filter(~col("verdict.rejected")).select("doc.*")


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    languages = sorted(dictionaries)
    vocabs = [dictionaries[language] for language in languages]
    vocabs += [b""] * (2 - len(vocabs))

    def build_predictor() -> TextFunction:
        normalizer = TextNormalizer(digits=False)
        compressors = [_build_compressor(vocab) for vocab in vocabs]

        def predict(text: bytes) -> tuple[str, float]:
            if not (languages and text):
                return UNDETERMINED, 0.0
            sizes = [_compressed_size(compressor, text) for compressor in compressors]
            best_index = min(range(len(languages)), key=sizes.__getitem__)
            best_size = sizes.pop(best_index)
            return languages[best_index], max(1 - best_size / min(sizes), 0.0)

        def predict_batch(texts: pa.LargeStringArray) -> pa.StructArray:
            labels, scores = zip(
                *map(predict, _extract_vocabularies(normalizer, texts.to_pylist()))
            )
            labels = np.array(labels)
            scores = np.array(scores)
            rejected = (scores < min_margin) | (labels == UNDETERMINED)
            return as_struct(lang_pred=labels, score=scores, rejected=rejected)

        return predict_batch

    return map_texts(
        build_predictor, "lang_pred string, score double, rejected boolean"
    )


def _extract_vocabularies(normalizer: TextNormalizer, texts: list[str]) -> list[bytes]:
    """Deduplicate each text's words, preserving order; duplicates compress well in any language."""
    normalized = normalizer.apply(texts)
    decoded = normalized.codes.tobytes().decode("utf-32-le")
    word_lists = (
        decoded[start:end].encode().split()
        for start, end in pairwise(normalized.offsets.tolist())
    )
    return [b" ".join([*dict.fromkeys(words), b""]) for words in word_lists]


def _build_compressor(vocab: bytes) -> zstandard.ZstdCompressor:
    # This strategy and target length disable literal compression, so only matches save space.
    # With entropy coding, gains from a small alphabet can outweigh the correct dictionary's matches.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=(len(vocab) + PIECE_BYTES).bit_length(),
        hash_log=17,
        min_match=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(vocab, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    chunks = (
        text[start : start + PIECE_BYTES] for start in range(0, len(text), PIECE_BYTES)
    )
    return sum(len(compressor.compress(b" " + chunk + _PADDING)) for chunk in chunks)
