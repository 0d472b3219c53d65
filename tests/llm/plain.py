"""Brute-force reference implementations of the corpus queries over (doc_id, text, source) lists."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from math import log10

from xxhash import xxh64_intdigest


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(tokens, length):
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def digest(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def quality_measures(docs):
    for doc_id, text, _ in docs:
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        ngram_counts = Counter(windows(tokens, 8))
        repeat_starts = (
            start
            for start, ngram in enumerate(windows(tokens, 8))
            if ngram_counts[ngram] > 1
        )
        n_repeated = len(
            {start + offset for start in repeat_starts for offset in range(8)}
        )
        yield (
            *(
                doc_id,
                len(tokens),
                len("".join(tokens)),
                sum(c in "#*$%&|<>" for c in text or ""),
            ),
            *(len(lines) - len(set(lines)), n_repeated),
            len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens),
        )


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = windows(tokens, min(4, len(tokens))) if tokens else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def connected_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking pairs within ``max_distance`` bits."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if (node ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def simhash_groups(docs):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in docs]
    components = connected_components([fp for _, fp in fingerprints], 4)
    for doc_id, doc_fp in fingerprints:
        member_ids = [
            other_id
            for other_id, fp in fingerprints
            if fp in components[doc_fp] and other_id is not None
        ]
        yield doc_id, f"{doc_fp:016x}", min(member_ids, default=None)


def repeated_positions(docs, tokenize, length):
    """Map each distinct (doc_id, text) to the token positions covered by previously seen n-grams."""

    def sort_key(document):
        doc_id, text = document
        return (
            doc_id is None,
            doc_id,
            xxh64_intdigest((text or "").encode(), 42) ^ 2**63,
        )

    seen, removed_by_doc = set(), {}
    for document in sorted({doc[:2] for doc in docs}, key=sort_key):
        removed_by_doc[document] = set()
        for start, ngram in enumerate(windows(tokenize(document[1]), length)):
            if ngram in seen:
                removed_by_doc[document].update(range(start, start + length))
            seen.add(ngram)
    return removed_by_doc


def repeated_passages(docs, length=20):
    removed_by_doc = repeated_positions(docs, words, length)
    for doc_id, text, _ in docs:
        removed = removed_by_doc[doc_id, text]
        retained_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]
        yield doc_id, len(retained_words) + len(removed), len(removed), digest(
            " ".join(retained_words)
        )


def repeated_bytes(docs, length=100):
    removed_by_doc = repeated_positions(
        docs, lambda text: (text or "").encode(), length
    )
    for doc_id, text, _ in docs:
        removed, content = removed_by_doc[doc_id, text], (text or "").encode()
        retained_bytes = bytes(
            byte for pos, byte in enumerate(content) if pos not in removed
        )
        yield doc_id, len(content), len(removed), sum(
            pos - 1 not in removed for pos in removed
        ), digest(retained_bytes)


def mix_targets(docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                size_per_weight * weights.pop(source), 3.0 * sizes[source]
            )
    for doc_id, text, source in docs:
        yield doc_id, len(words(text)), sizes[source], targets[source]


def license_mentions(docs):
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    for doc_id, text, _ in docs:
        tokens = terms(text)
        mentions = {
            start: label
            for name, label in label_by_name.items()
            for start, ngram in enumerate(windows(tokens, len(name.split())))
            if " ".join(ngram) == name
        }
        position_range = min(mentions, default=None), max(mentions, default=None)
        yield doc_id, len(tokens), len(mentions), *position_range, ",".join(
            sorted(set(mentions.values()))
        )


def word_count_scores(docs):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2

    tokenized_docs = [
        (doc_id, [*words(ascii_lower(text)), None]) for doc_id, text, _ in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(tokens), n_known, total, score


def contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = terms(text)
        for ngram in windows(tokens, min(13, len(tokens))) if tokens else []:
            item_ids_by_ngram.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    for doc_id, text, _ in docs:
        tokens = terms(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        yield doc_id, len(tokens), len(hit_positions), len(item_ids), digest(
            ",".join(sorted(item_ids))
        ), contaminated
