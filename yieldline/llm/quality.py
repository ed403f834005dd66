"""Quality filtering: remove low-quality lines, then reject documents that lost too much text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from yieldline.llm import arrays
from yieldline.llm.tasks import make_batched_udf, whole_text, with_struct_fields
from yieldline.llm.words import CASE_SENSITIVE, SHINGLE_WORDS, Words, shingles

SYMBOLS = b"#*$%&|<>"
MENU_SEPARATORS = ("|", ">", ">>", "/", "::", "›", "•", "·")
SENTENCE_END = r"""(?:[.!?…؟।]["')\]»”’]*(?:\s|$)|[。！？][」』”]*)"""
MENU_ENTRIES = (
    r"^\W*(?:home|menu|search|log ?in|sign (?:in|up)|next|previous|back to top|read more"
    r"|skip to (?:main )?content|share this|contact us|about us)\W*$"
)
BOILERPLATE_NOTICES = (
    r"all rights reserved|©|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)"
    r"|uses? cookies|enable javascript|lorem ipsum|subscribe to our|follow us on|powered by"
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long, "
    "n_boilerplate_lines long, lost_chars long, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level thresholds, followed by document-level thresholds."""

    max_unfinished_share: float = 0.5
    max_symbol_share: float = 0.2
    max_exclamations_per_word: float = 1.0
    max_separator_share: float = 0.2
    max_echo_share: float = 0.4
    max_notice_words: int = 25

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality statistics, ``clean_text`` and the ``kept`` flag to each row, without a shuffle.

    Words are split on ASCII whitespace. A line with words is removed if it triggers any rule:

    - punctuation: most of it follows its last sentence terminator, or it has too many symbols or
      exclamation and question marks;
    - navigation: it is a list of menu entries, or a single common menu entry;
    - boilerplate: it is a short legal or promotional notice, or it has too many consecutive
      repeated words.

    ``base_failed`` flags text that is too short or too repetitive before cleaning. It is based on
    ``n_words`` and ``n_repeat_words``, the number of words covered by duplicate five-word shingles.
    Any other text is kept unless the ratio of ``lost_chars`` to ``word_chars`` is too high.
    Null and empty texts have no words and fail. Rows are evaluated independently, so duplicates get
    the same result.
    """
    quality_udf = make_batched_udf(
        docs.sparkSession, partial(_evaluate_texts, rules), _RESULT_SCHEMA
    )
    return with_struct_fields(docs, quality_udf(whole_text()))


def _evaluate_texts(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_bounds = arrays.get_list_offsets(lines_by_text)
    words = Words(lines, CASE_SENSITIVE)
    hashes = words.hashes()
    symbol_counts = words.count_bytes(SYMBOLS)
    char_counts = arrays.sums(words.ends - words.starts, words.bounds)
    char_counts -= words.count_bytes(_CONTINUATION_BYTES)

    has_bad_punctuation = (words.counts > 0) & (
        _is_mostly_unterminated(lines, rules.max_unfinished_share)
        | (symbol_counts > rules.max_symbol_share * char_counts)
        | (words.count_bytes(b"!?") > rules.max_exclamations_per_word * words.counts)
    )
    is_short = words.counts <= rules.max_notice_words
    is_separator = np.isin(
        hashes, Words(pa.array(MENU_SEPARATORS), CASE_SENSITIVE).hashes()
    )
    is_navigation = _match_lines(lines, is_short, MENU_ENTRIES) | (
        arrays.sums(is_separator, words.bounds)
        > rules.max_separator_share * words.counts
    )
    is_boilerplate = _match_lines(lines, is_short, BOILERPLATE_NOTICES) | (
        _count_consecutive_repeats(hashes, words.bounds)
        > np.maximum(rules.max_echo_share * words.counts, 2)
    )
    keep_mask = ~(has_bad_punctuation | is_navigation | is_boilerplate)

    sum_per_text = partial(arrays.sums, bounds=line_bounds)
    n_words = sum_per_text(words.counts)
    word_chars = sum_per_text(char_counts)
    lost_chars = sum_per_text(char_counts * ~keep_mask)
    n_repeat_words = _count_repeated_words(hashes, words.bounds[line_bounds])
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    clean_lines = arrays.lists_of(
        lines.filter(keep_mask), arrays.sizes_to_offsets(keep_mask)[line_bounds]
    )
    return arrays.make_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=sum_per_text(symbol_counts),
        n_dup_lines=sum_per_text(
            _flag_duplicate_lines(lines, line_bounds) & (words.counts > 0)
        ),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (lost_chars <= rules.max_lost_share * word_chars),
        n_punctuation_lines=sum_per_text(has_bad_punctuation),
        n_navigation_lines=sum_per_text(is_navigation),
        n_boilerplate_lines=sum_per_text(is_boilerplate),
        lost_chars=lost_chars,
        clean_text=pc.binary_join(clean_lines, "\n"),
    )


def _match_lines(lines: pa.Array, mask: np.ndarray, pattern: str) -> np.ndarray:
    is_match = np.zeros(len(lines), bool)
    is_match[mask] = pc.match_substring_regex(
        lines.filter(mask), pattern, ignore_case=True
    )
    return is_match


def _is_mostly_unterminated(lines: pa.Array, max_share: float) -> np.ndarray:
    is_unterminated = ~_match_lines(
        lines, np.ones(len(lines), bool), rf"{SENTENCE_END}\s*$"
    )
    unterminated_lines = lines.filter(is_unterminated)
    tails = pc.replace_substring_regex(unterminated_lines, f"^.*{SENTENCE_END}", "")
    tail_chars, line_chars = (
        pc.utf8_length(part).to_numpy() for part in (tails, unterminated_lines)
    )
    is_unterminated[np.flatnonzero(is_unterminated)] = (
        tail_chars > max_share * line_chars
    )
    return is_unterminated


def _count_consecutive_repeats(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each line that equal the preceding word."""
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[bounds] = False
    return np.diff(np.searchsorted(np.flatnonzero(is_repeat), bounds))


def _flag_duplicate_lines(lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
    dedup_keys = (
        arrays.parent_indices(bounds) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    shingle_hashes, shingle_bounds = shingles(hashes, bounds, SHINGLE_WORDS)
    repeat_counts = np.zeros(len(bounds) - 1, np.int64)
    for text_index, text_shingles in enumerate(
        np.split(shingle_hashes, shingle_bounds[1:-1])
    ):
        sorted_shingles = np.sort(text_shingles)
        duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        if len(duplicates):
            gaps = np.diff(np.flatnonzero(np.isin(text_shingles, duplicates)))
            repeat_counts[text_index] = (
                SHINGLE_WORDS + np.minimum(gaps, SHINGLE_WORDS).sum()
            )
    return repeat_counts
