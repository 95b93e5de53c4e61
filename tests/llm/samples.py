"""Made-up documents for the tests, with nulls, repeats, ties and column names that operators use inside."""

import random

WORDS = {"aa": "the of and river stone house green walking under light".split(),
         "bb": "der und nicht straße zwischen grün laufen haus wasser licht".split()}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, pattern string, label string, node int, lines int"


def prose(seed, lang="aa", n=120, per_line=12):
    pick = random.Random(seed)
    words = [pick.choice(WORDS[lang]) + pick.choice(["", "s", "e", "ing"]) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + per_line]) for i in range(0, n, per_line))


def texts():
    base = prose(1)
    shared = "\n".join(prose(99).split("\n")[:4])
    out = {i: prose(i, "aa" if i % 3 else "bb") for i in range(2, 30)}
    out |= {40: base, 41: base, 42: base.replace("river", "water", 1), 43: prose(5) + "\n" + shared, 44: shared + "\n" + prose(6),
            50: None, 51: "", 52: " \t\n", 53: "word", 54: "123 456\n!!", 55: "a" * 5000, 56: "x y\n" * 300, 57: "Grüße 😀 ñ  é" * 30,
            58: prose(7, n=6000)}
    return out


def table(spark, rows=None):
    """The documents with extra columns, whose names clash with those that operators use inside."""
    rows = texts() if rows is None else rows
    data = [(i, t, None if t is None or i % 7 == 0 else ("aa" if i % 3 else "bb"), [None, "s1", "s2", "s3"][i % 4], 1, 2, "p", "l", 3, 4)
            for i, t in rows.items()]
    return spark.createDataFrame(data, SCHEMA)


def smallest_reachable(nodes, links):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}
