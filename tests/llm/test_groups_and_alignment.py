"""Fingerprint groups, tokenizer alignment and the conversation trie against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np

from yojana.llm import conversation_trie, simhash, token_alignment


def grouped(ids: list[int], linked) -> dict[int, int]:
    """The smallest id that chains of links lead to, for each id."""
    least = {}
    for i in sorted(range(len(ids)), key=ids.__getitem__):
        waiting = [i]
        while waiting:
            at = waiting.pop()
            if ids[at] not in least:
                least[ids[at]] = ids[i]
                waiting.extend(linked(at))
    return least


def test_fingerprint_groups_equal_brute_force(spark):
    import xxhash

    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 200]))) for _ in range(120)]
    texts += [" ".join(w if rng.random() > 0.01 else "x" for w in t.split(" ")) for t in texts if len(t) > 500 for _ in range(3)]
    texts += [None, "", " \n\t", "One", "one", "a b c", "A  b\nc", "é ü " * 50, texts[0], "w " * 100_000]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]

    codes = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        codes.append(sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)))
    every = np.array(codes, np.uint64)
    least = grouped([r[0] for r in rows], lambda i: np.flatnonzero(np.bitwise_count(every ^ every[i]) <= 4))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, code int")
    got = {r["doc_id"]: (r["code"] % 2**64, r["component_id"]) for r in simhash.fingerprint_groups(docs).collect()}
    assert got == {i: (code, least[i]) for (i, _), code in zip(rows, codes)}
    assert len(set(least.values())) < len(rows) - 20


def test_crowded_shards_find_every_link(spark):
    """Many fingerprints within a few bits of each other, in shards that are dealt again."""
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**63, 400, np.uint64)
    for _ in range(3):
        codes = np.unique(np.concatenate([codes, codes[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
                                          ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))]))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    for shard_rows in (simhash.SHARD_ROWS, 3):
        links = defaultdict(list)
        for a, b in simhash.close_fingerprints(table, shard_rows).collect():
            assert (a ^ b).bit_count() <= 4 or (a % 2**64 ^ b % 2**64).bit_count() <= 4
            links[a % 2**64].append(b % 2**64)
            links[b % 2**64].append(a % 2**64)
        ids, place = codes.tolist(), {c: i for i, c in enumerate(codes.tolist())}
        assert grouped(ids, lambda i: [place[c] for c in links[ids[i]]]) == grouped(
            ids, lambda i: np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 4))


def aligned_by_hand(rows: list[tuple]) -> set[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment.byte_letters()
    bytes_a = {i: bytes(letters[c] for c in entry) for entry, i in a.get_vocab().items()}
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
    found, texts_with = [], Counter()
    for name, text in rows:
        ids_a, ids_b = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        groups, left = [], (f" {text}".encode() if text else b"")
        if b"".join(map(bytes_a.get, ids_a)) == b"".join(map(bytes_b.__getitem__, ids_b)) == left:
            ends_a, ends_b = [np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in ((bytes_a, ids_a), (bytes_b, ids_b))]
            at = (0, 0)
            for end in sorted(set(ends_a) & set(ends_b)):
                to = ends_a.index(end) + 1, ends_b.index(end) + 1
                groups.append((ids_a[at[0]:to[0]], ids_b[at[1]:to[1]]))
                at = to
        links = [(x, y) for own, other in groups for x in own for y in other]
        texts_with.update(set(links))
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        found.append((name, groups, links, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (x, _), n in texts_with.items():
        most[x] = max(most[x], n)
    return {(name, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(texts_with[p] == most[p[0]] for p in links), sum(texts_with[p] for p in links), digest)
            for name, groups, links, digest in found}


def test_tokenizer_alignment_equals_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "  x", "x ", "a\n\nb  c", "\r\n\r\n  \t x;\r\n", "x  <s> </s> <|endoftext|> <0x41>", "a▁b", "x\x1cy !\x1c z\0",
             "日本語テキスト" * 300, "ab12" * 3000, "x" * 9000, "don't we'll 'tis", "ﬁ ½ 😀 é", "　x \xa0y\xa0 z"]
    texts += ["".join(rng.choice("ab é\n\t .▁日'1\xa0\r  ") for _ in range(rng.randrange(60))) for _ in range(800)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    want = aligned_by_hand(rows)
    for most_broadcast in (token_alignment.MOST_BROADCAST, 40):
        assert {tuple(r) for r in token_alignment.align_tokenizers(docs, most_broadcast=most_broadcast).collect()} == want


def test_wide_groups_count_every_link():
    ids_a, ids_b = np.arange(600) % 7, np.arange(500) % 11
    group, pair, times = token_alignment.group_links(np.append(ids_a, 3), np.append(ids_b, 4), np.array([600, 1]), np.array([500, 1]))
    got = Counter()
    for g, p, t in zip(group.tolist(), pair.tolist(), times.tolist()):
        got[g, p >> 32, p & 0xFFFFFFFF] += t
    assert got == Counter((0, a, b) for a in ids_a.tolist() for b in ids_b.tolist()) + Counter([(1, 3, 4)])


def trie_by_hand(rows: list[tuple], members: list[int]) -> list[tuple]:
    turns = defaultdict(list, {m: [] for m in members})
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple(t[2:] for t in sorted(own, key=lambda t: t[:2])) for conv, own in turns.items()}
    nodes = defaultdict(list)
    for conv, own in whole.items():
        for depth in range(len(own) + 1):
            nodes[own[:depth]].append(conv)
    children, leaves, saved = Counter(k[:-1] for k in nodes if k), Counter(), Counter()
    for key, convs in nodes.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
        for depth in range(len(key) + 1):
            leaves[key[:depth]] += key not in children
            saved[key[:depth]] += (len(convs) - 1) * words
    return sorted((min(convs), len(key), min(nodes[key[:-1]]) if key else -1, len(convs), children[key], leaves[key], saved[key],
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(key)).encode()).hexdigest())
                  for key, convs in nodes.items())


def test_conversation_trie_equals_brute_force(spark):
    """Made-up chat turns: a third of the conversations are copies, many begin alike, one is long, some are empty."""
    rng = random.Random(2)
    rows = [(conv, turn, rng.choice(["user", None, ""]), rng.choice(["hi there", "so\tit is ", None, ""]))
            for conv in range(300) for turn in [None, *range(rng.randrange(6))]]
    rows += [(conv, turn, "user", "again and again") for conv in range(300, 450) for turn in range(3)]
    rows += [(450, turn, "user", f"{turn % 9}") for turn in range(150)]
    members = [*range(455)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    listed = spark.createDataFrame([(m,) for m in members], "conv_id long")
    got = conversation_trie.prefix_trie(table, listed).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == trie_by_hand(rows, members)
    assert conversation_trie.prefix_trie(table.limit(0)).count() == 0


def test_trie_grown_in_parts_equals_one_tree():
    import json

    rng = random.Random(1)
    for _ in range(500):
        keys = sorted({b"".join(bytes([rng.randrange(3)]) * 16 for _ in range(rng.randrange(5))) for _ in range(rng.randrange(1, 12))})
        rows = [(k, [1] * (len(k) // 16), {len(k) // 16: [i, 1, 0, 0, 0, f"{i}"]}) for i, k in enumerate(keys)]
        cuts = sorted(rng.choices(range(len(rows) + 1), k=3))
        parts = [r for a, b in zip([0, *cuts], [*cuts, len(rows)]) for r in conversation_trie.grow(iter(rows[a:b]), whole=False)]
        top = list(conversation_trie.grow(((r[10], *json.loads(r[11])) for r in parts if r[10] is not None), whole=True))
        plain = [sorted(r[:2] + r[3:8] for r in rows) for rows in ([r for r in parts if r[10] is None] + top, conversation_trie.grow(iter(rows), whole=True))]
        assert plain[0] == plain[1]


def test_branches_grow_to_all_bytes():
    root, keys = conversation_trie.Branches(b""), [bytes([b]) * 16 for b in range(0, 256, 3)] + [b"\x03" * 32]
    for key in reversed(keys):
        conversation_trie.insert(root, key, key)
    assert root.bytes is None and [k for k, _, _ in conversation_trie.walk(root)] == sorted(keys)
