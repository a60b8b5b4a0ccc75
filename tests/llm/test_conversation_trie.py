import hashlib
import random

from blazeline.llm import conversation_trie as ct


def brute_force(conversations):
    """All nodes from a dictionary of every prefix."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1] or "") for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                     len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def some_conversations(rng, n):
    """Made-up chats that share many beginnings, some of them long or without turns."""
    chats = {}
    for c in rng.sample(range(-50, 5000), n):
        start = chats[rng.choice(list(chats))] if chats and rng.random() < 0.7 else []
        own = [(rng.choice(["user", "assistant"]), rng.choice("abc") * rng.randrange(3)) for _ in range(rng.randrange(4))]
        chats[c] = start[:rng.randrange(len(start) + 1)] + own + ([("user", "x")] * 40 if rng.random() < 0.03 else [])
    return chats


def joined(chats, stretch):
    """The trie built in stretches of a few conversations, without Spark."""
    def key(turn):
        return hashlib.md5(repr(turn).encode()).digest()

    paths = sorted((b"".join(map(key, turns)), c, [len(t[1]) for t in turns]) for c, turns in chats.items())
    paths = [(path, chars, {len(chars): (1, c, 0, 0, 0)}) for path, c, chars in paths]
    nodes = []
    while len(paths) > stretch:
        ends = []
        for i in range(0, len(paths), stretch):
            finished, left = ct.join_stretch(paths[i:i + stretch], whole=False)
            nodes, ends = nodes + finished, ends + left
        paths = ends
    nodes += ct.join_stretch(paths, whole=True)[0]
    first = {n[0]: n[2] for n in nodes}
    assert len(first) == len(nodes)
    return sorted(((n[2], n[3], n[4] if n[1] is None else first[n[1]], *n[5:]) for n in nodes), key=str)


def test_stretches_of_any_length_give_the_same_trie():
    for seed in range(40):
        rng = random.Random(seed)
        chats = some_conversations(rng, rng.choice([1, 2, 9, 60]))
        expected = [row[:-1] for row in brute_force(chats)]
        for stretch in (3, 7, 1000):
            assert joined(chats, stretch) == sorted(expected, key=str)


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ct, "IDS_PER_CHUNK", 7)
    chats = some_conversations(random.Random(5), 200) | {c: [("user", "hello")] for c in range(6000, 6100)}
    rows = [(c, d if d else None, role if role != "user" else None, text or None, c)
            for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path long")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = sorted((tuple(r) for r in ct.describe_trie(turns, ids).collect()), key=str)
    assert found == brute_force(chats)
    assert ct.describe_trie(turns.limit(0)).count() == 0
