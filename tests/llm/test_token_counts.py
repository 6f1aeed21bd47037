"""Token counts against the tokenizers library."""

from tokenizers import Tokenizer

from folioflow.llm import token_counts
from folioflow.llm.tokenizing import tokenizer_file


def expected(text):
    return len(Tokenizer.from_file(tokenizer_file(token_counts.VOCABULARY)).encode(text or "", add_special_tokens=False).ids)


# Special strings, letters whose lower case joins the next mark, new and unassigned characters.
ODD = [
    None, "", " \n ", "it's IT'S 'tis don''t", "<|endoftext|><|startoftext|>a<|endoftext", "W̊ Å İstanbul ẞ ﬁ",
    "\U0001e030\U00010d4a\U0001fae9 x\U0001c800y Ᲊ", "a\x00b\x1cc\x85d e​f", "日本語、テキスト 123½②", "word" * 5000, "x " * 20_000,
]


def test_counts_equal_the_librarys(spark, documents, texts, monkeypatch):
    odd = spark.createDataFrame(list(enumerate(ODD, 1000)), "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(odd)
    wanted = {d: (len((t or "").encode()), expected(t)) for d, t in [*texts.items(), *enumerate(ODD, 1000)]}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()} == wanted
    monkeypatch.setattr(token_counts, "BLOCK_PAIRS", 50)  # many blocks
    found = token_counts.report_token_counts(docs, 100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == wanted
    assert {r.doc_id for r in found if r.over_limit} == {d for d, (_, n) in wanted.items() if n > 100}


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a"), (3, "a"), (4, None)], "doc_id long, text string").selectExpr("*", "'x' as word", "1 as block")
    found = sorted((r.doc_id or 0, r.n_tokens) for r in token_counts.count_tokens(docs).collect())
    assert found == [(0, 2), (3, 1), (3, 1), (4, 0)]
    assert token_counts.count_tokens(docs.where("false")).count() == 0
