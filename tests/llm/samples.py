"""Small test corpora. All text is synthetic, and some is deliberately malformed."""

import random

from formloom.sources.tables import local_table

_SYLLABLES = "ka lo mi ne ru sa ti vo ché ßa ño".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_WORDS))]

# Names that collide with columns the operators create internally.
CONFLICTING_COLUMNS = (
    "score count row start word spans hot trusted host fingerprint contaminated".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İi ǅ 😀 日本語のテキスト nbsp line \x00nul \x1c\x1f\x85",
    "a  b\n\n\nc \n d\r\n\r\n e 　 f's  'll 12 3.5 \n\n<|endoftext|> tail  ",
    "x" * 3000,
    "same line\nsame line\n \n \nsame line \nsame line",
    "la " * 400,
]


def prose(seed, words):
    rng = random.Random(seed)
    sampled_words = rng.choices(_WORDS, _WEIGHTS, k=words)
    sentences = [
        " ".join(sampled_words[i : i + 9]).capitalize() + "."
        for i in range(0, words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def junk(seed, words):
    tokens = prose(seed, words).split()
    variants = (" | ".join(tokens), "$$$ ".join(tokens), "!! ".join(tokens).upper())
    return (*variants, " ".join(tokens[:3] * words))[seed % 4]


def edge_case_rows():
    """Return shuffled ``(doc_id, text)`` rows that cover edge cases.

    Includes unusual, long, duplicate and near-duplicate texts, and null, duplicate, negative and
    very large ids.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 30 + 17 * seed) for seed in range(20)),
        prose(99, 12_000),
    ]
    texts += [texts[15], texts[15], texts[29] + " more", texts[20][:500] + texts[25]]
    rows = [(3 * i - 7, text) for i, text in enumerate(texts)]
    rows += [rows[12], (rows[13][0], None), (None, prose(50, 40)), (2**62, texts[17])]
    return random.Random(1).sample(rows, len(rows))


def by_id(rows):
    """Map each distinct non-null document id to its text, in ascending id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def make_documents_df(spark, rows, partitions=3):
    df = local_table(spark, rows, "doc_id long, text string")
    extra_columns = (f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    return df.selectExpr("*", *extra_columns).coalesce(partitions)


def make_ids_df(spark, doc_ids):
    return local_table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")
