"""Texts made up for the tests."""

import random


def documents(seed: int, originals: int, copies: int) -> list[tuple[int, str | None]]:
    """Ids and texts: originals, edited and exact copies of some, and odd texts (null, blank, one word, long)."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 5)))
    texts: list[str | None] = []
    for k in range(originals):
        text = [word() for _ in range(r.choice((3, 40, 150)))]
        texts.append(" ".join(text))
        for c in range(copies if k % 3 == 0 else 0):
            edited = list(text)
            for _ in range(c // 2):
                edited[r.randrange(len(edited))] = word()
            texts.append("  ".join(edited).upper() if c == 1 else "\n".join(edited))
    texts += [None, None, "", " \t\n", "One", "one", "a b c d", "A b\x0bc d", "x" * 50_000, "é ß 漢字 🙂 z"]
    texts += [" ".join(word() for _ in range(20_000))] * 2
    ids = list(range(10, 10 + len(texts)))
    r.shuffle(ids)
    return list(zip(ids, texts, strict=True))
