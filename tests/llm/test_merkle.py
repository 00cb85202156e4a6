"""Test the Merkle manifest against reference trees built level by level in memory."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import queries
from ledgerline.llm.merkle import Manifest, build_manifest, compute_root_from_proof
from tests.llm.support import read_table, table
from tests.support import to_dicts

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
COLLIDING_COLUMNS = ("tree", "key", "leaf", "item", "index", "place", "proof", "root")


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(doc):
    values = [doc[name] for name in FIELDS]
    return digest(
        *["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    )


def build_tree_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            [digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)]
        )
    return levels


def iter_proof_path(levels, index):
    for nodes in levels[:-1]:
        pair_start = index - index % 2
        yield "".join(nodes[pair_start:index]), "".join(
            nodes[index + 1 : pair_start + 2]
        )
        index //= 2


def iter_postorder(levels, level, index=0):
    if level >= 0 and index < len(levels[level]):
        for child in (2 * index, 2 * index + 1):
            yield from iter_postorder(levels, level - 1, child)
        yield level, levels[level][index]


def build_reference_trees(docs):
    """Return the levels of the per-language and top trees, and each document with its proof."""
    docs = sorted(
        docs,
        key=lambda doc: (
            doc["doc_id"] is not None,
            doc["doc_id"],
            compute_leaf_hash(doc),
        ),
    )
    langs = sorted(
        {doc["lang"] for doc in docs}, key=lambda x: (x is not None, (x or "").encode())
    )
    docs_by_lang = {
        lang: [doc for doc in docs if doc["lang"] == lang] for lang in langs
    }
    trees = {
        lang: build_tree_levels([*map(compute_leaf_hash, docs_by_lang[lang])])
        for lang in langs
    }
    top_tree = build_tree_levels([trees[lang][-1][0] for lang in langs])
    proofs = [
        (
            doc,
            trees[lang][-1][0],
            [
                *iter_proof_path(trees[lang], index),
                *iter_proof_path(top_tree, lang_index),
            ],
        )
        for lang_index, lang in enumerate(langs)
        for index, doc in enumerate(docs_by_lang[lang])
    ]
    return trees, top_tree, proofs


def make_edge_case_documents():
    sizes = {None: 5, "": 1, "de": 2, "en": 67, "fr": 16, "zh": 17, "ｚ": 3, "😀": 4}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [(n * 37 % 127 - 9, f"é{n}", lang, "web", n) for n, lang in enumerate(langs)]
    rows += [
        (None, None, "en", None, None),
        (200, "", "en", "", 0),
        (200, "-", "en", "-", 1),
    ]
    rows += [(201, "long " * 200_000, "de", "web", 10**6), *[rows[20]] * 30]
    return [dict(zip(queries.DOCUMENTS.columns, row)) for row in rows]


def build_test_manifest(spark, docs, **options):
    df = table(spark, [tuple(doc.values()) for doc in docs], queries.DOCUMENTS.schema)
    df = df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})
    return build_manifest(df.repartition(3), FIELDS, carry=["leaf"], **options)


@pytest.mark.parametrize(
    ("block_levels", "limits"), [(2, "tight_limits"), (8, "spark")]
)
def test_log_and_proofs_match_reference_trees(spark, request, block_levels, limits):
    request.getfixturevalue(limits)
    trees, top_tree, proofs = build_reference_trees(make_edge_case_documents())
    manifest = build_test_manifest(
        spark, make_edge_case_documents(), block_levels=block_levels
    )
    assert manifest.root() == top_tree[-1][0]

    log = to_dicts(manifest.log().orderBy("position"))
    for tree_key, levels in {
        (True, None): top_tree,
        **{(False, k): v for k, v in trees.items()},
    }.items():
        tree_nodes = [
            node for node in log if (node["is_top"], node["group"]) == tree_key
        ]
        actual = [
            (node["position"], (node["level"], node["digest"])) for node in tree_nodes
        ]
        assert actual == list(enumerate(iter_postorder(levels, len(levels) - 1)))

    rows = to_dicts(
        manifest.proofs().withColumn("folded", compute_root_from_proof("leaf", "proof"))
    )
    assert {(row["root"], row["folded"], row["item"]["leaf"]) for row in rows} == {
        (top_tree[-1][0], top_tree[-1][0], "mine")
    }
    actual = [
        (r["leaf"], r["subroot"], [tuple(s.values()) for s in r["proof"]]) for r in rows
    ]
    assert sorted(actual) == sorted(
        (compute_leaf_hash(doc), *rest) for doc, *rest in proofs
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    (doc,) = make_edge_case_documents()[:1]
    single_row_manifest = build_test_manifest(spark, [doc])
    (row,) = to_dicts(single_row_manifest.proofs(F.col("item.doc_id") == doc["doc_id"]))
    assert (row["subroot"], row["root"], row["proof"]) == (
        compute_leaf_hash(doc),
        compute_leaf_hash(doc),
        [],
    )

    empty = build_test_manifest(spark, [])
    assert empty.root() is None and empty.log().isEmpty() and empty.proofs().isEmpty()


def test_saved_manifest_generates_proofs_and_audits_a_copy(spark, tmp_path):
    docs = make_edge_case_documents()
    path = str(tmp_path / "manifest")
    root = build_reference_trees(docs)[1][-1][0]
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, path)
    build_test_manifest(spark, docs, block_levels=4).save(path)
    saved = Manifest.load(spark, path)
    with pytest.raises(FileExistsError):
        saved.save(path)
    assert saved.proofs().select(
        compute_root_from_proof("leaf", "proof")
    ).collect() == [(root,)] * len(docs)

    def run_audit(copied_docs, trusted_root=None):
        df = table(
            spark,
            [tuple(doc.values()) for doc in copied_docs],
            queries.DOCUMENTS.schema,
        )
        df = df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})
        return {key: rest for key, *rest in saved.audit(df, trusted_root).collect()}

    assert run_audit(reversed(docs), root) == {}
    assert sum(missing for _, missing, _ in run_audit([]).values()) == len(docs)
    with pytest.raises(ValueError, match="not to"):
        run_audit(docs, digest(root))

    # Simulate data corruption.
    corrupted = [
        {**doc, "text": ""} if doc["doc_id"] is None else doc for doc in docs[1:-2]
    ]
    assert run_audit([*corrupted, {**docs[0], "doc_id": 999}]) == {
        docs[0]["doc_id"]: ["removed", 1, 0],
        docs[-1]["doc_id"]: ["removed", 2, 0],
        None: ["altered", 1, 1],
        999: ["added", 0, 1],
    }


def test_empty_manifest_can_be_saved(spark, tmp_path):
    build_test_manifest(spark, []).save(str(tmp_path))
    saved = Manifest.load(spark, str(tmp_path))
    df = table(spark, [(1, "a", "en", "web", 1)], queries.DOCUMENTS.schema)
    assert saved.root() is None and saved.audit(df).collect() == [(1, "added", 0, 1)]


def test_only_altered_documents_fail_verification(spark, data_dir):
    _, top_tree, proofs = build_reference_trees(read_table(data_dir, "documents"))
    root, expected = top_tree[-1][0], []
    for doc, subroot, path in proofs:
        altered = zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 0
        node = compute_leaf_hash({**doc, "n_chars": doc["n_chars"] + altered})
        for left, right in path:
            node = digest(left, node, right)
        proof_hash = digest(*[left + right for left, right in path])
        expected.append(
            (
                doc["doc_id"],
                compute_leaf_hash(doc),
                subroot,
                root,
                proof_hash,
                node,
                not altered,
            )
        )
    assert sorted(queries.manifest_verification(spark, data_dir).collect()) == sorted(
        expected
    )
