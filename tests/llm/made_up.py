"""Small corpora made up for the tests, with nulls, copies, repeated rows and clashing columns."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row long, part int, queue string, places string, n int, kept string")


def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) + rng.choice(["", "", ",", ".", ".\n"]) for _ in range(n)) + "."

    shared = prose(90)
    base = prose(200)
    near = base.split(" ")
    near[50] = "changed"
    out = [None, "", " \n\t ", "one", "two words", base, base, " ".join(near), base.upper(), prose(4000),
           prose(40) + " " + shared, shared + " " + prose(60), prose(20) + "\n" + shared + "\n" + prose(20),
           "again and again " * 120, "x" * 3000, "a b " * 900]
    return out + [prose(rng.randint(5, 300)) for _ in range(30)]


def documents(spark):
    """(rows as (doc_id, text), table). One row is repeated and two have no doc_id."""
    found = [(i * 3 % 101, t) for i, t in enumerate(texts())]
    found += [found[5], (None, found[5][1]), (None, None)]
    rows = [(i, t, "en", None if k % 7 == 0 else f"s{k % 3 % 2}", 0, 1, 2, "q", "p", 3, "k") for k, (i, t) in enumerate(found)]
    return found, spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
