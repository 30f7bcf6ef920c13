import zlib

import numpy as np
import tokenizers

from martcraft.llm.packing import pack, rank_file


def test_pieces_cover_every_token_once(spark, tokenizer_dir):
    texts = [None, "", "short", "Zwei drei, vier!\n\n 12 'll <|endoftext|>", "long words here " * 900, "é日本🙂 " * 50,
             "<|endoftext|>  a <|endoftext|", " " * 1_100_000 + "end"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = pack(docs, rank_file(tokenizer_dir), window=64).collect()
    model = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sorted(pieces) == list(range(len(texts)))
    for doc, own in pieces.items():
        ids = np.array(model.encode(texts[doc] or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for number, own in sequences.items():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at == 64 or number == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))


def test_empty_table(spark, tokenizer_dir):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), rank_file(tokenizer_dir)).collect() == []
