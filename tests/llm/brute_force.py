"""Brute-force reference implementations of the corpus operators, over {doc_id: text}."""

import re
from collections import Counter
from itertools import combinations

WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def find_near_duplicates(texts: dict, width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = tuple(words(lower_ascii(text)))
        shingles[doc_id] = (
            set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        )
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for id_a, id_b in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        smaller, larger = shingles[id_a], shingles[id_b]
        if (
            smaller
            and 5 * len(smaller) >= 4 * len(larger)
            and clusters[id_a] is not clusters[id_b]
        ):
            if 9 * len(smaller & larger) >= 4 * (len(smaller) + len(larger)):
                merged = clusters[id_a] | clusters[id_b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def without_repeated_substrings(texts: dict, width: int) -> list[tuple]:
    """Remove n-grams seen in earlier documents. Return (doc_id, n_words, n_removed, text) rows."""
    seen, result = set(), []
    for doc_id in sorted(texts):
        tokens = tuple(words(texts[doc_id]))
        ngrams = windows(tokens, width)
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        result.append((doc_id, len(tokens), len(removed), deduped_text))
    return result


def without_repeated_bytes(texts: dict, width: int) -> list[tuple]:
    """Remove repeated byte windows. Return (doc_id, n_bytes, kept bytes, removed spans) rows."""
    encoded = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    counts = Counter(
        hash(window) for data in encoded.values() for window in windows(data, width)
    )
    result = []
    for doc_id, data in encoded.items():
        removed, span_end = set(), 0
        for pos, window in enumerate(windows(data, width)):
            if counts[hash(window)] > 1:
                removed.update(range(max(pos, span_end), pos + width))
                span_end = pos + width
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        result.append((doc_id, len(data), deduped_bytes, positions_to_spans(removed)))
    return result


def without_repeated_line_runs(texts: dict, min_lines: int) -> list[tuple]:
    """Remove previously seen runs of lines. Return (doc_id, n_removed_lines, text) rows."""
    seen, result = set(), []
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if words(line)]
        stripped_lines = tuple(
            lines[index].strip(WHITE_SPACE) for index in nonblank_indices
        )
        duplicate_positions = set()
        for pos, run in enumerate(windows(stripped_lines, min_lines)):
            if run in seen:
                duplicate_positions.update(range(pos, pos + min_lines))
            seen.add(run)
        removed = {
            index
            for start, end in positions_to_spans(duplicate_positions)
            for index in range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
        }
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result.append(
            (doc_id, len(removed), deduped_text if removed else texts[doc_id])
        )
    return result


def compute_text_statistics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 5)
    counts = Counter(ngrams)
    repeated = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def find_license_names(text: str | None) -> tuple:
    """Find license mentions. Return (n_words, n_base, first_word, last_word, base_labels)."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    license_names = {
        "gpl": "gnu general public license".split(),
        "apache": "apache license".split(),
        "cc-by": "cc by".split(),
        "mit": "mit license".split(),
    }
    matches = [
        (pos, label)
        for label, name in license_names.items()
        for pos, window in enumerate(windows(tokens, len(name)))
        if window == name
    ]
    positions = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(positions, default=None)
    last = max(positions, default=None)
    return len(tokens), len(matches), first, last, ",".join(labels)


def find_benchmark_overlaps(
    text: str | None, items: list[str | None]
) -> list[tuple[int, int]]:
    """Find spans matching a 13-gram with up to two substitutions, or a whole 8-12 word item."""

    def tokenize(raw: str | None) -> list[str]:
        return re.findall("[0-9a-z\x80-\x9f\xa1-῿⁀-\U0010ffff]+", (raw or "").lower())

    tokens, covered = tokenize(text), set()
    for item in map(tokenize, items):
        width, max_substitutions = (
            (13, 2) if len(item) >= 13 else (max(len(item), 8), 0)
        )
        vocabulary = set(item)
        for pos, window in enumerate(windows(tokens, width)):
            if sum(
                word not in vocabulary for word in window
            ) <= max_substitutions and any(
                sum(map(str.__ne__, window, ngram)) <= max_substitutions
                for ngram in windows(item, width)
            ):
                covered.update(range(pos, pos + width))
    return positions_to_spans(covered)
