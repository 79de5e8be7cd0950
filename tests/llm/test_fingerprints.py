"""Tests for Merkle tree fingerprints against pure-Python paragraph hashing and comparison."""

import re
from hashlib import sha256
from itertools import accumulate
from os.path import commonprefix
from random import Random

from pyspark.sql.functions import array, col, explode

from tallyfold.llm.fingerprints import (
    changed_paragraphs,
    edited_range,
    fingerprint_documents,
    tree_similarity,
    merkle_tree,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, table

LINES = [f"{generate_text(seed, 5, 'de')} \U00020bb7\n" for seed in range(80)]


def split_paragraphs(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text or "")


def root(text):
    def hash_node(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [[]]
    for paragraph in split_paragraphs(text):
        sections[-1].append(f"{hash_node('paragraph', paragraph)[:32]}{len(paragraph)}")
        if sections[-1][-1][0] in "01" or not paragraph.strip(" \t\r\n"):
            sections.append([])
    return hash_node(
        "document", ",".join(hash_node("section", ",".join(s)) for s in sections if s)
    )


def compare_texts(text, other_text):
    left = split_paragraphs(text)
    right = split_paragraphs(other_text)
    if left == right:
        return 1.0, None
    shared_chars, union_chars = (
        len("".join(s)) for s in (set(left) & set(right), set(left) | set(right))
    )
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return shared_chars / (union_chars + 1), (
        len("".join(left[:prefix_len])),
        len("".join(left[: len(left) - suffix_len])),
    )


def generate_edited_text(rng):
    lines = list(LINES)
    for _ in range(rng.randint(1, 3)):
        start = rng.randrange(len(lines))
        lines[start : start + rng.randrange(3)] = rng.choices(
            ["new\n", "\n", LINES[0]], k=2
        )
    return "".join(lines)


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n",
        "\nx",
        "x\r\n",
        "a\nb",
        "b\na",
        "a;b,",
        "".join(LINES),
    ]
    rows = [*enumerate([*texts, "many lines\n\n" * 50_000]), (None, "x"), (None, "x")]
    trees_df = fingerprint_documents(documents(spark, rows))
    assert_rows_equal(
        trees_df.select("doc_id", "tree.root"), [(n, root(text)) for n, text in rows]
    )
    assert len(set(map(root, texts))) == len({text or "" for text in texts})
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_insertion_preserves_other_section_digests(spark):
    rows = [(1, "".join(LINES)), (2, "".join([LINES[0], "new\n", *LINES[1:]]))]
    digest_rows = (
        fingerprint_documents(documents(spark, rows))
        .select("tree.sections.digest")
        .collect()
    )
    before, after = (set(row.digest) for row in digest_rows)
    assert len(before) > 4 and len(before - after) <= 1


def test_similarity_and_edited_range_match_reference(spark):
    rng, base_text = Random(0), "".join(LINES)
    long_text = "".join(f"{number}\n" for number in range(60_000))
    pairs = [(base_text, generate_edited_text(rng)) for _ in range(30)]
    pairs += [
        (a, b) for a in [*EDGE_CASE_TEXTS, "x\n", "x\nx\n"] for b in (None, "\n", "x\n")
    ]
    pairs += [
        (base_text, base_text),
        (base_text, base_text * 2),
        (long_text, long_text.replace("\n31234\n", "\n?\n")),
    ]
    pairs += [pair[::-1] for pair in pairs]
    trees_df = table(spark, "a string, b string", pairs).select(
        *[explode(array(merkle_tree(col(name)))).alias(name) for name in "ab"]
    )
    actual_df = trees_df.select(
        tree_similarity(trees_df.a, trees_df.b), edited_range(trees_df.a, trees_df.b)
    )
    assert_rows_equal(actual_df, [compare_texts(*pair) for pair in pairs])


def test_returns_offsets_of_all_changed_paragraphs(spark):
    rng = Random(1)
    old_texts = {doc_id: "".join(LINES) for doc_id in [*range(12), None]}
    new_texts = {doc_id: generate_edited_text(rng) for doc_id in old_texts} | {
        0: old_texts[0],
        1: None,
        99: "all\nnew",
    }
    expected = [
        (doc_id, end - len(paragraph), end)
        for doc_id, text in new_texts.items()
        for paragraph, end in zip(
            split_paragraphs(text), accumulate(map(len, split_paragraphs(text)))
        )
        if doc_id is not None
        and paragraph not in split_paragraphs(old_texts.get(doc_id))
    ]
    tree_dfs = [
        fingerprint_documents(documents(spark, r))
        for r in ([*old_texts.items()] * 2, new_texts.items())
    ]
    assert_rows_equal(changed_paragraphs(*tree_dfs), expected)
