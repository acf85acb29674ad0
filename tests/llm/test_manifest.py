import zlib
from hashlib import sha256

import pytest

from lakeshore.llm.manifest import document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def digest(*inputs):
    return sha256("".join(inputs).encode()).hexdigest()


def leaf_of(row, more=0):
    doc_id, text, lang, source, n_chars, _ = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """Root of a list of leaves and, for each, the nodes (digest, whether it stands left) beside its way up."""
    ways, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            if i ^ 1 < len(nodes):
                way.append((nodes[i ^ 1], i % 2 == 1))
            else:
                way.append(None)
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], ways


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault("" if row[2] is None else "=" + row[2], []).append(row)
    names = sorted(groups, key=str.encode)
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[name] = tree([leaf_of(r) for r in groups[name]])
    root, tops = tree([trees[n][0] for n in names])
    result = []
    for name, top in zip(names, tops):
        for row, way in zip(groups[name], trees[name][1]):
            altered = row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = leaf_of(row, altered)
            for beside in way + top:
                node = digest(node) if beside is None else digest(beside[0], node) if beside[1] else digest(node, beside[0])
            proof = digest(*[b[0] for b in way + top if b])
            result.append((row[0], leaf_of(row), trees[name][0], root, proof, node, node == root))
            assert (node == root) != altered
    return result


def proofs(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    result = document_proofs(spark, folder)
    assert result.dtypes[0] == ("doc_id", "bigint") and result.columns[1:] == [
        "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return [tuple(r) for r in result.collect()]


def order(rows):
    return sorted(rows, key=str)


def test_proofs_equal_a_plain_binary_tree(spark, scratch):
    sizes = {"en": 4200, "de": 65, "fr": 64, "é": 2, "es": 1, None: 7, "": 129}
    rows = [(i * 10 + k, f"text {i} é", lang, "a" if i % 3 else None, i if i % 5 else None, 1)
            for k, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    assert order(proofs(spark, scratch, rows)) == order(expected(rows))


@pytest.mark.parametrize("rows", [
    [(5, "one", "en", "s", 3, 0)],
    [(None, None, None, None, None, None)] * 3,
    [(1, "copy", "en", "s", 4, 0)] * 300 + [(2, "copy", "en", "s", 4, 0), (None, "", "en", "s", 2**63 - 1, 0), (13, "", "en", "", 2**63 - 1, 0)],
])
def test_odd_tables(spark, scratch, rows):
    assert order(proofs(spark, scratch, rows)) == order(expected(rows))


def test_no_rows(spark, scratch):
    assert proofs(spark, scratch, []) == []
