"""Small documents made up for the tests of corpus operators."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_id string, home string, place string"


def rows(texts, first=0):
    """Documents of the given texts; the last columns have names that operators use inside."""
    return [(first + i, t, "en", "s", None if t is None else len(t), "x", "y", None) for i, t in enumerate(texts)]


def corpus(seed=1, n=60):
    """Texts with shared passages, near copies, repeats, odd white space and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    passages = [" ".join(word() for _ in range(r.randint(8, 60))) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [r.choice(passages) if r.random() < 0.4 else " ".join(word() for _ in range(r.randint(1, 40))) for _ in range(r.randint(1, 6))]
        texts.append(r.choice([" ", "\n", "\t ", "  "]).join(parts))
    for _ in range(n // 3):
        words = r.choice(texts).split(" ")
        words[r.randrange(len(words))] = word()
        texts.append(" ".join(words))
    loop = "ab " * 150
    return [*texts, texts[3], texts[3], None, "", " \n\t ", "one", loop, "x" * 700, "x" * 450, "long " + " ".join(word() for _ in range(5000)), passages[0] * 3]
