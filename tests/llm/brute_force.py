"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter
from hashlib import sha256

import xxhash


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def coverage_mask(size: int, starts, length: int) -> bytearray:
    mask = bytearray(size)
    for start in starts:
        mask[start : start + length] = b"\1" * length
    return mask


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def repeated_bytes(docs, length: int = 100) -> list[tuple]:
    def sort_key(row):
        doc_id, text = row
        return (
            doc_id is None,
            doc_id or 0,
            xxhash.xxh64_intdigest((text or "").encode(), 42),
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=sort_key):
        data, starts = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                starts.append(start)
            seen.add(data[start : start + length])
        mask = coverage_mask(len(data), starts, length)
        deduped_hash = sha256(
            bytes(byte for byte, removed in zip(data, mask) if not removed)
        ).hexdigest()
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            deduped_hash,
        )
    return [results[row] for row in docs]


def repeated_passages(docs, length: int = 35) -> list[tuple]:
    tokenized = [(doc_id, tuple(split_on_whitespace(text))) for doc_id, text in docs]
    counts = Counter(
        window for _, words in tokenized for window in sliding_windows(words, length)
    )
    results = []
    for doc_id, words in tokenized:
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, length))
            if counts[window] > 1
        ]
        mask = coverage_mask(len(words), starts, length)
        deduped_text = " ".join(
            word for word, removed in zip(words, mask) if not removed
        )
        results.append((doc_id, len(words), sum(mask), digest(deduped_text)))
    return results


def document_quality(docs) -> list[tuple]:
    results = []
    for doc_id, text in docs:
        words = tuple(split_on_whitespace(text))
        n_words = len(words)
        n_chars = sum(map(len, words))
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        n_duplicate_lines = len(lines) - len(set(lines))
        ngram_counts = Counter(sliding_windows(words, 5))
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, 5))
            if ngram_counts[window] > 1
        ]
        n_repeated_words = sum(coverage_mask(n_words, starts, 5))
        failed = n_words < 10 or 100 * n_repeated_words > 20 * n_words
        anomalous = 10 * n_symbols > n_words or 2 * n_duplicate_lines > len(lines)
        anomalous |= (
            not 2 * n_words <= n_chars <= 20 * n_words
            or 2 * sum(map(str.isupper, text or "")) > n_chars
        )
        results.append(
            (
                doc_id,
                n_words,
                n_chars,
                n_symbols,
                n_duplicate_lines,
                n_repeated_words,
                failed,
                not failed | anomalous,
            )
        )
    return results


def benchmark_overlap(docs, items) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        if words := tuple(tokenize_words(text)):
            for window in sliding_windows(words, min(13, len(words))):
                ngram_index.setdefault(window, set()).add(
                    "" if item_id is None else str(item_id)
                )
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tuple(tokenize_words(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(words, length)):
                if window in ngram_index:
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= ngram_index[window]
        contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        ids_digest = digest(",".join(sorted(matched_ids)))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                ids_digest,
                contaminated,
            )
        )
    return results


def simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def connected_components(nodes, is_adjacent) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        frontier = [] if root in roots else [root]
        while frontier:
            roots.update(dict.fromkeys(frontier, root))
            frontier = [
                n
                for n in nodes
                if n not in roots and any(is_adjacent(n, f) for f in frontier)
            ]
    return roots


def near_duplicates(docs) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    roots = connected_components(
        {bits for _, bits in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    canonical_ids = {}
    for doc_id, bits in sorted(row for row in fingerprints if row[0] is not None):
        canonical_ids.setdefault(roots[bits], doc_id)
    return [
        (doc_id, f"{bits:016x}", canonical_ids.get(roots[bits]))
        for doc_id, bits in fingerprints
    ]


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    targets = {name: 0.0 for name in sizes if not weights.get(name)}
    while remaining := sizes.keys() - targets.keys():
        level = (budget - sum(targets.values())) / sum(
            weights[name] for name in remaining
        )
        capped = {
            n: max_epochs * sizes[n]
            for n in remaining
            if weights[n] * level > max_epochs * sizes[n]
        }
        targets |= capped or {name: weights[name] * level for name in remaining}
    return targets


def chat_digests(rows) -> list[tuple]:
    results = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        turns = [(role, text) for *_, role, text in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        results.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    return results
