"""Brute-force reference implementations that compute the operators' expected results."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tests.llm.corpus import split_words


def remove_repeated_words(rows, window):
    """Yield each row's ID, word count, removed word count and remaining words after deduplication."""

    def sliding_windows(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in sliding_windows(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(sliding_windows(words))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def shingles(text, width):
    """Return the set of word shingles in a text."""
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_groups(rows, width, threshold):
    """Compare all pairs and map each ID to its shingle count and the minimum ID in its connected component."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    ):
        if Fraction(
            len(shingle_sets[left] & shingle_sets[right]),
            len(shingle_sets[left] | shingle_sets[right]),
        ) >= Fraction(str(threshold)):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def compute_rule_counts(text):
    """Count words, word characters, symbols, lines, duplicate lines and repeated words."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, window in enumerate(trigrams)
        if counts[window] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_pii_spans(text):
    """Yield the validated spans matched by the simplest form of each PII pattern."""

    def passes_luhn(digits):
        return (
            sum(
                int(d)
                for i, digit in enumerate(digits[::-1])
                for d in str(int(digit) * (1 + i % 2))
            )
            % 10
            == 0
        )

    patterns = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda matched, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda matched, digits: max(map(int, matched.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda matched, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda matched, digits: 9 <= len(digits) <= 15,
        ),
    }
    for kind, (pattern, is_valid) in patterns.items():
        yield from (
            (kind, *m.span(), True)
            for m in re.finditer(pattern, text)
            if is_valid(m[0], re.sub("[^0-9]", "", m[0]))
        )


def digest(html):
    """Return the Base32-encoded SHA-1 digest of a page."""
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def remove_repeated_bytes(rows, window):
    """Yield each row's ID, byte count, removed byte count, maximal removed spans and remaining bytes."""

    def sliding_windows(content):
        return [
            content[start : start + window]
            for start in range(len(content) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in sliding_windows((text or "").encode()):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start, ngram in enumerate(sliding_windows(content)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removed_mask)]
        yield doc_id, len(content), removed_mask.count(b"x"), spans, bytes(
            b for b, flag in zip(content, removed_mask) if not flag
        )


def count_phrases(rows, max_words):
    """Count the occurrences of each phrase (a tuple of words) per group in ``(group, text)`` rows."""
    counts = Counter()
    for group, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = split_words(segment, lower=True)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[group, tuple(words[start:end])] += 1
    return counts


def find_collocations(rows, min_count, max_words, limit):
    """Yield each group's top phrases as (group, rank, phrase, count, cut, left count, right count, total words, score)."""
    counts = count_phrases(rows, max_words)
    candidates = defaultdict(list)
    frequent = {
        (group, words): n
        for (group, words), n in counts.items()
        if n >= min_count and len(words) > 1
    }
    subsumed = {
        (group, words[start:end])
        for (group, words), count in frequent.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * count >= 80 * counts[group, words[start:end]]
    }
    for group, words in frequent.keys() - subsumed:
        count = counts[group, words]
        splits = [
            (cut, counts[group, words[:cut]], counts[group, words[cut:]])
            for cut in range(1, len(words))
        ]
        score, *weakest_split = min(
            (2_000_000 * count // (left + right), cut, left, right)
            for cut, left, right in splits
        )
        candidates[group].append(
            (-score, -count, " ".join(words).encode(), *weakest_split)
        )
    for group, entries in candidates.items():
        for rank, (score, count, phrase, *weakest_split) in enumerate(
            sorted(entries)[:limit], 1
        ):
            yield group, rank, phrase.decode(), -count, *weakest_split, counts[
                group, ()
            ], -score


def build_trie_nodes(conversations):
    """Yield a ``queries.build_trie_report`` row per node, given a mapping of IDs to lists of ``(role, text)``."""
    ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    for node, ids in ids_by_node.items():
        subtree = [path for path in ids_by_node if path[: len(node)] == node]
        n_leaves = sum(not children[path] for path in subtree)
        saved_bytes = sum(
            (len(ids_by_node[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_node[node[:-1]][0] if node else None
        terminal_digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        yield ids[0], len(node), parent_id, len(ids), len(
            children[node]
        ), n_leaves, saved_bytes, terminal_digest


def _mix_hashes(left, right):
    value = (left * 0x9E3779B97F4A7C15 + right) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def _fingerprint(text):
    content = text.encode()
    value = _mix_hashes(int.from_bytes(content[:8], "little"), 1)
    for start in range(8, len(content), 8):
        value = _mix_hashes(value, int.from_bytes(content[start : start + 8], "little"))
    if len(content) > 64:
        value = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest())
    return _mix_hashes(value, len(content))


def quality_score(text, embeddings, output_weights):
    """Return the probability of label 1, averaging each word's unigram, bigram and mean character n-gram vectors."""
    vectors, prev_hash = [], 1
    for word in split_words(text):
        word_hash, padded = _fingerprint(word), f" {word} "
        ngrams = [
            padded[i : i + size]
            for size in (2, 3, 4)
            for i in range(len(padded) - size + 1)
        ]
        for hashes in (
            [_mix_hashes(word_hash, 0)],
            [0 if word_hash == prev_hash else _mix_hashes(prev_hash, word_hash)],
            map(_fingerprint, ngrams),
        ):
            vectors.append(
                embeddings[[value % len(embeddings) for value in hashes]]
                .astype(float)
                .mean(axis=0)
            )
        prev_hash = word_hash
    negative_logit, positive_logit = (
        output_weights @ (sum(vectors) / len(vectors)) if vectors else (0, 0)
    )
    return 1 / (1 + math.exp(negative_logit - positive_logit))
