"""Texts made up for the tests: copies, near copies, shared passages and odd rows."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
            for _ in range(count)]


def texts() -> list[str | None]:
    base, passage = words(1, 200), words(2, 60)
    near = [*base[:100], "changed", *base[101:]]
    far = [w if i % 9 else "other" for i, w in enumerate(base)]
    return [" ".join(base), " ".join(near), " ".join(base), " ".join(far), " ".join(base).upper(),
            " ".join([*words(3, 40), *passage, *words(4, 30)]),
            "\n".join([" ".join(passage), *words(5, 70)]),
            " ".join([*words(6, 10), *passage[5:], "end"]),
            " ".join([*words(8, 20), *passage, *words(9, 20)] * 3),
            None, "", " \t\n", "one", "one", "two words", "\x85\u3000é\x1c\u0301 😀",
            "same " * 120, " ".join(words(7, 30000)), " " * 3000 + "x", "\0nul in text"]


def documents(spark):
    """One row for each text, one of them repeated as a whole and one id given to two texts."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t) if t else None)
            for i, t in enumerate(texts())]
    rows += [rows[0], (1, "a text of its own under a known id", None, "s1", None),
             (None, " ".join(words(1, 200)), None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)
