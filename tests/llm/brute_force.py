"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

ASCII_WHITESPACE = " \t\n\v\f\r"


def ascii_lowercase(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def ngrams(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_ngrams = ngrams(words, 5)
    counts = Counter(word_ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(word_ngrams)
        if counts[ngram] > 1
        for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def compute_contamination(text, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(len(tokenize(item_text)), 13)
        item_ngrams = set(ngrams(tokenize(item_text), size)) - {()}
        for start, ngram in enumerate(ngrams(words, size)):
            if ngram in item_ngrams:
                hit_positions |= set(range(start, start + size))
                matched_ids |= {str(item_id)} if item_id is not None else set()
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(matched_ids),
    }


def remove_repeated_lines(rows):
    """Return the lines retained after deduplication for each (doc_id, text) row."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in ascii_lowercase(text).split("\n") if doc_id is not None else ():
            doc_ids_by_line[line.strip(ASCII_WHITESPACE)].add(doc_id)

    def should_keep(doc_id, key):
        is_short_or_rare = len(key) < 20 or len(doc_ids_by_line[key]) < 3
        return doc_id is None or is_short_or_rare or doc_id == max(doc_ids_by_line[key])

    return [
        [
            line
            for line in (text or "").split("\n")
            if should_keep(doc_id, ascii_lowercase(line).strip(ASCII_WHITESPACE))
        ]
        for doc_id, text in rows
    ]


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def cluster_near_duplicates(texts):
    """Map each document id to the smallest id in its connected component of near duplicates."""
    words_by_doc = {
        doc_id: split_words(ascii_lowercase(text)) for doc_id, text in texts.items()
    }
    bags = {
        doc_id: Counter(ngrams(words, 5) or [tuple(words)])
        for doc_id, words in words_by_doc.items()
    }
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            doc_ids_by_shingle[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    candidate_groups = set(map(tuple, doc_ids_by_shingle.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        sizes = sorted((len(words_by_doc[a]), len(words_by_doc[b])))
        is_candidate = clusters[a] is not clusters[b] and 2 * sizes[0] >= sizes[1]
        if is_candidate and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {doc_id: min(cluster) for doc_id, cluster in clusters.items()}


def find_exact_repeats(texts, size=50):
    """Return each document's word positions covered by n-grams seen in a document with a smaller id."""
    seen, repeated_positions = set(), {}
    for doc_id in sorted(texts):
        hashes = [
            hash(ngram)
            for ngram in ngrams(split_words(ascii_lowercase(texts[doc_id])), size)
        ]
        repeated_positions[doc_id] = {
            i + j
            for i, ngram_hash in enumerate(hashes)
            if ngram_hash in seen
            for j in range(size)
        }
        seen.update(hashes)
    return repeated_positions


def find_rule_based_spans(text):
    """Return the (entity_type, start, end) spans of well-formed PII, by type and then by start."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(d << (i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(float, v.split("."))) <= 255),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
