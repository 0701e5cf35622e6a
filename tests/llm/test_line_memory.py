"""Memory that a task takes to hash the lines of its documents."""

import tracemalloc

import pyarrow as pa

from clearwell.llm.line_dedup import SHORTEST, Lines, _chunks


def test_lines_are_hashed_in_small_chunks():
    texts = ["\n".join(f"line {i} of document {doc}, made up for this test" for i in range(40)) for doc in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    seen = []
    for ids, chunk in _chunks(batch):
        Lines("\n".join(chunk), SHORTEST).segments()
        seen += ids
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == list(range(2000))
    assert peak < 20 << 20
