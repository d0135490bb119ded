"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import xxhash

STOP_WORDS = "the of and to in is that with for as".split()
SYLLABLES = "ba ke li mo nu ra se ti vo zu pel dor".split()
TOXIC_WORDS = "blorg snarp gruck wézel".split()
# Column names that the operators also use, to test for name collisions.
CONFLICTING_COLUMNS = """score fingerprint n_tokens n_words words ids kept copy rate count rank row key hash
    text_hash component_id values group shard terms label toxic lines digest license part""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_clean_text(seed, num_words=120):
    """Generate sentences of synthetic words and stop words, three sentences per line."""
    rng = random.Random(seed)

    def make_word():
        if rng.random() < 0.35:
            return rng.choice(STOP_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    sentences = [
        " ".join(make_word() for _ in range(10)).capitalize() + "."
        for _ in range(num_words // 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_low_quality_text(seed):
    """Generate text that is corrupted in one of four ways, selected by the seed."""
    words = make_clean_text(seed).split()
    return [
        " ".join(word + "$$$" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(str(7919 * i % 10007) for i in range(100 * seed, 100 * seed + 100)),
    ][seed % 4]


def make_toxic_text(seed, num_words=60):
    first, second = random.Random(seed).sample(TOXIC_WORDS, 2)
    return f"{make_clean_text(seed, num_words)} {first.capitalize()}, {second}!"


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "it's  I'LL 've'd   spaced \n\n out \n",
    "<|endoftext|>a <|endoftext|> <|ENDOFTEXT|><|startoftext|>",
    "ΟΔΟΣ İstanbul ẞß ÀÉÞÿ × ÷, é́ ́ naïve word\u0085  x y",
    "数据 データ 🙂🙂 \x00\x1c\x7f 12345 ٣٤ ½ a.b,c...!? .\n",
    "a" * 301 + " " + "ab" * 200,
]


def make_edge_case_documents():
    """Return rows covering edge-case and very long texts, duplicate rows, and duplicate or null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_clean_text(0, 30_000),
                make_clean_text(1),
                make_clean_text(1),
            ]
        )
    )
    duplicates = [
        (100, make_clean_text(2)),
        (100, make_clean_text(2)),
        (100, make_clean_text(3)),
    ]
    return (
        rows
        + duplicates
        + [
            (None, make_clean_text(4)),
            (None, make_clean_text(5)),
            (None, None),
            (-5, make_clean_text(6)),
        ]
    )


def table(spark, rows, schema, num_partitions=3):
    """Build a DataFrame from the rows, adding columns whose names collide with the operators' own."""
    schema = pa.schema(schema)
    columns = {
        f.name: pa.array([row[i] for row in rows], f.type) for i, f in enumerate(schema)
    }
    extra_columns = {
        name: pa.array(["x"] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(extra_columns | columns)).repartition(
        num_partitions
    )


def make_documents_df(spark, rows, num_partitions=3):
    return table(
        spark, rows, {"doc_id": pa.int64(), "text": pa.string()}, num_partitions
    )
