"""Which documents the corpus pipeline keeps, and that it works on empty tables."""

import random

import xxhash

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, texts, toxic):
    """A folder with ``texts`` by id as documents, all of them labelled."""
    spark.createDataFrame([(k, x, "en", "web", len(x or "")) for k, x in texts.items()], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def fingerprint(text):
    """The bits set in over half of the hashes of all three-word shingles."""
    words = text.split()
    hashes = [xxhash.xxh64(" ".join(words[k: k + 3]), seed=42).intdigest() for k in range(len(words) - 2)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_clean_first_copies_stay(spark, tmp_path):
    # Made-up texts: random words, some with an insult, exact copies and copies with a word more.
    draw = random.Random(3)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(3, 8))) for _ in range(2_000)]
    texts = {k: " ".join(draw.choices(words, k=400)) for k in range(100)}
    toxic = set(range(80, 100))
    for k in toxic:
        texts[k] = "you are a stupid moron " * 3 + " ".join(texts[k].split()[:20])
    for k in range(10):
        texts[100 + k] = texts[k].replace(" ", "\n ")
        texts[200 + k] = texts[10 + k] + " end"
    packed = corpus_pipeline.run(spark, tables(spark, tmp_path, texts, toxic))
    apart = {200 + k for k in range(10) if (fingerprint(texts[10 + k]) ^ fingerprint(texts[200 + k])).bit_count() > 3}
    assert len(apart) < 5
    assert {r[0] for r in packed.select("doc_id").collect()} == set(range(80)) | apart


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, {}, set())).collect() == []
