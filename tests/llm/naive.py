"""Independent brute-force reference implementations of the corpus operators."""

import base64
import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name="byte_bpe_multi_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def edit_distance(a, b):
    """Return the restricted Damerau-Levenshtein (optimal string alignment) distance."""
    cost = [[i + j for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            substitution_cost = cost[i - 1][j - 1] + (a[i - 1] != b[j - 1])
            cost[i][j] = min(cost[i - 1][j] + 1, cost[i][j - 1] + 1, substitution_cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                cost[i][j] = min(cost[i][j], cost[i - 2][j - 2] + 1)
    return cost[-1][-1]


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, distance=3):
    """Map each id to the smallest id in its connected component.

    Compares all pairs of unsigned fingerprints and links those within Hamming ``distance``.
    """
    ids = sorted(fingerprints)
    values = np.array([fingerprints[doc_id] for doc_id in ids], "u8")
    component_ids = {}
    for root in range(len(ids)):
        stack = [root]
        while stack:
            node = stack.pop()
            if ids[node] not in component_ids:
                component_ids[ids[node]] = ids[root]
                is_neighbor = np.bitwise_count(values ^ values[node]) <= distance
                stack += np.flatnonzero(is_neighbor).tolist()
    return component_ids


def deduplicate_lines(texts, min_length=20, min_docs=3):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower(line.strip(WHITESPACE))].add(doc_id)
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_length and len(ids) >= min_docs
    }
    return {
        doc_id: [
            line
            for line in (text or "").split("\n")
            if owner_by_line.get(lower(line.strip(WHITESPACE)), doc_id) == doc_id
        ]
        for doc_id, text in texts.items()
    }


def text_statistics(text):
    tokens = words(text)
    lines = (text or "").split("\n")
    ngrams = [" ".join(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(count - 1 for line, count in Counter(lines).items() if words(line)),
        len(repeated_positions),
    )


def find_contamination(texts, items, ngram_size=10):
    """Map each document id to its word count, matched word positions and matched item ids."""

    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split_words(text)
        for i in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index[tuple(tokens[i : i + ngram_size])].add(item_id)
    lengths, result = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        tokens = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if matched_ids := ngram_index.get(tuple(tokens[i : i + length])):
                    hit_positions |= set(range(i, i + length))
                    item_ids |= matched_ids
        result[doc_id] = (len(tokens), hit_positions, item_ids)
    return result


def classify_url(url, rules):
    """Return a URL's host, path, longest matching rule and verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = lower(host_and_path.split("/")[0])
    path = host_and_path[len(host) :]
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])
