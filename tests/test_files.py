"""Tests for byte-range reads of text files and block gzip writes. All test data is synthetic."""

import gzip
import random
import struct
import zlib
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from strandwise import schemas
from strandwise.plans import archive, publishing
from strandwise.sources import bed, block_gzip, ranges, tsv
from strandwise.sources.lines import iter_line_blocks, read_lines, read_named_lines
from strandwise.sources.ranges import FileRange, RangeReader
from strandwise.sources.region_hits import (
    COLUMNS,
    GROUP_LIST_COLUMNS,
    read_region_hits,
    union_groups,
    write_region_hits,
)
from tests.awkward import random_dna, write_tables
from tests.support import (
    assert_same_rows,
    configured,
    read_part_lines,
    get_physical_plan,
    collect_sorted_rows,
    get_scratch_file_sizes,
)

CODECS = ["plain", "gzip", "blocks", "indexed blocks"]
NAMES = st.one_of(
    st.sampled_from(
        ["NA", ".", "region_start!", '"', '""', "%0A", '"%25"', "\ufeffx", "#", " a "]
    ),
    st.text('\n\r\t"%0A9\\ é\x00', max_size=6),
)


def write_compressed_text(path, text: bytes, codec: str, block_size: int = 97) -> str:
    path = path.with_name(path.name + (".gz" if codec != "plain" else ""))
    if codec.endswith("blocks"):
        bgzf_path = (
            path
            if codec == "indexed blocks"
            else path.parent / "_elsewhere" / path.name
        )
        block_gzip.write_blocks(
            [text[i : i + block_size] for i in range(0, len(text), block_size)],
            [f"file:{bgzf_path}"],
        )
        text = bgzf_path.read_bytes()
    path.write_bytes(gzip.compress(text) if codec == "gzip" else text)
    return str(path)


def with_max_partition_bytes(spark, max_bytes):
    return configured(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)})


def build_fasta_contents(lines) -> dict[str, bytes]:
    rows_by_file = groupby(sorted(lines), lambda row: row[0])
    return {
        path: "".join(f"{row[2]}\n" for row in rows).encode()
        for path, rows in rows_by_file
    }


@pytest.mark.parametrize("codec", CODECS)
@settings(
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(st.text("a\n\r", max_size=80), st.integers(1, 90), st.integers(1, 20))
def test_byte_ranges_read_every_line_exactly_once(
    tmp_path, monkeypatch, codec, text, split_size, block_size
):
    monkeypatch.setattr(ranges, "BLOCK_BYTES", block_size)
    path = write_compressed_text(tmp_path / "text", text.encode(), codec, block_size)
    file_size = (tmp_path / path).stat().st_size
    actual = []
    line_offset = 0
    for split_index in range(-(-file_size // split_size)):
        reader = RangeReader(
            FileRange(f"file:{path}", file_size, split_size, split_index)
        )
        for lines_before, position, lines in iter_line_blocks(reader):
            assert RangeReader(reader.place).read(position, len(lines)) in (
                lines,
                lines[:-1],
            )
            actual += enumerate(
                lines.decode().split("\n")[:-1], line_offset + lines_before
            )
        line_offset = len(actual) if reader.is_split else 0
    assert sorted(actual) == list(
        enumerate(text.removesuffix("\n").split("\n") if text else [])
    )


def test_gzip_index_stores_compressed_and_uncompressed_block_offsets(tmp_path):
    text = random.Random(0).randbytes(200_000)
    block_gzip.write_blocks([text], [f"file:{tmp_path}/data.gz"])
    compressed = (tmp_path / "data.gz").read_bytes()
    index = (tmp_path / "_data.gz.gzi").read_bytes()
    assert gzip.decompress(compressed) == text and struct.unpack_from("<Q", index) == (
        3,
    )
    assert compressed.endswith(
        bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000")
    )
    for gzip_offset, text_offset in struct.iter_unpack("<2Q", index[8:]):
        assert (
            zlib.decompressobj(31).decompress(compressed[gzip_offset:])
            == text[text_offset : text_offset + block_gzip.BLOCK_TEXT_BYTES]
        )


def test_many_files_are_read_in_one_scan_without_copying(spark, tmp_path):
    line = "\t".join(["chr1", "1", "2", "x" * 5000, ".", "+"])
    paths = [
        write_compressed_text(
            tmp_path / f"{i}.bed", f"{line}\nbad {i}".encode(), "plain"
        )
        for i in range(1000)
    ]
    scratch_before = get_scratch_file_sizes(spark)
    lines_df = read_named_lines(spark, paths)
    assert get_physical_plan(lines_df).count("Scan") == get_physical_plan(
        lines_df
    ).count("MapInArrow") == 1 and "Union" not in get_physical_plan(lines_df)
    assert_same_rows(
        bed.get_rejected_lines(lines_df),
        [(path, 2, f"bad {i}", "too_few_fields") for i, path in enumerate(paths)],
    )
    assert (
        sum(
            size
            for path, size in get_scratch_file_sizes(spark).items()
            if path not in scratch_before
        )
        < 1000 * len(line) / 10
    )


def test_line_numbers_are_consistent_across_codecs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "BLOCK_BYTES", 500)
    lines = [random_dna(random.Random(i), i % 300) + "é\r" for i in range(600)]
    for i, codec in enumerate(CODECS):
        write_compressed_text(
            tmp_path / f"[{i}] 100%", "\n".join(lines).encode("utf-8-sig"), codec
        )
    with with_max_partition_bytes(spark, 8000):
        actual_df = read_lines(spark, f"{tmp_path}/*100*").drop("file_path")
    assert_same_rows(actual_df, list(enumerate(lines, 1)) * len(CODECS))


LINE_WRAP_CASES = {
    "even": (["ACGT", "ACGT", "AC"], True),
    "returns": (["", "ACGT\r", "ACGT\r", "A \r", "", " "], True),
    "one line": (["ACGT" * 50], True),
    "space for a line feed": (["ACGT", "ACGT ACGT"], True),
    "long last": (["ACGT", "ACGTA"], False),
    "gap": (["ACGT", "", "ACGT"], False),
    "indented": ([" ACG"], False),
    "wide": (["ACGT", "Aé"], False),
}


@settings(
    max_examples=3,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.tuples(NAMES, st.none() | NAMES, st.none() | st.floats(allow_nan=False)),
        min_size=60,
        max_size=80,
    )
)
def test_arbitrary_names_and_scores_round_trip(spark, tmp_path_factory, samples):
    path = f"{tmp_path_factory.mktemp('names')}/out"
    rows = []
    for i, (name, nullable_name, score) in enumerate(
        [*samples, ('"a\nb\r\t', "NA", 5e-324), ("", "", None)]
    ):
        hit = (
            (name, i, i + 1, name, 3.25, "+", nullable_name, "A")
            if i % 5
            else (None,) * 8
        )
        region = name, i, i + 9, nullable_name, score, nullable_name
        rows.append((["", "a+b/%2F\n"][i % 2], "control", *region, *hit))
    table = pa.Table.from_pylist(
        [dict(zip(schemas.REGION_HITS.names, row)) for row in rows]
    )
    region_hits_df = spark.createDataFrame(
        table.cast(to_arrow_schema(schemas.REGION_HITS))
    )
    write_region_hits(region_hits_df, path)
    with with_max_partition_bytes(spark, 400):
        assert Counter(
            map(tuple, read_region_hits(spark, path, grouped=True).collect())
        ) == Counter(rows)
    lines = read_part_lines(f"{path}/comparison=__HIVE_DEFAULT_PARTITION__/grp=control")
    assert len(lines) == 1 + len(rows[::2]) and {
        line.count("\t") for line in lines
    } == {13}

    hits_df = region_hits_df.where("motif_start IS NOT NULL").select(
        *schemas.HITS.names
    )
    bed.write_hits(hits_df, f"{path}.bed")
    assert_same_rows(bed.read_hits(spark, f"{path}.bed"), hits_df)


def build_group_file_content(num_regions: int, num_with_motif: int) -> bytes:
    rng = random.Random(num_regions)
    lines = ["\t".join(COLUMNS)]
    for start in range(0, 100 * num_regions, 100):
        hit = (
            f'c {start} {start + 9} m 4.5 + "NA" {random_dna(rng, 9)}'
            if start < 100 * num_with_motif
            else ". -1 -1 . -1 . . ."
        )
        lines.append(f'c {start} {start + 50} "a b" high + {hit}'.replace(" ", "\t"))
    return "\r\n".join(lines).encode()


@pytest.mark.parametrize("codec", CODECS)
def test_large_file_is_split_across_tasks(spark, tmp_path, monkeypatch, codec):
    monkeypatch.setattr(ranges, "BLOCK_BYTES", 20_000)
    path = write_compressed_text(
        tmp_path / "group.tsv", build_group_file_content(20_000, 20_000), codec, 5000
    )
    with with_max_partition_bytes(spark, 50_000):
        df = union_groups(spark, [("c", "control", "label", path)]).withColumn(
            "task", spark_partition_id()
        )
    starts, region_ids, scores, partition_ids = zip(
        *collect_sorted_rows(
            df.select("region_start", "region_id", "region_score", "task")
        )
    )
    assert (
        starts == tuple(range(0, 2_000_000, 100))
        and set(region_ids) == {"a\tb"}
        and set(scores) == {None}
    )
    assert max(Counter(partition_ids).values()) < len(starts) / 5


def test_group_list_handles_duplicate_labels_shared_files_and_missing_control(
    spark, tmp_path
):
    dense_path = write_compressed_text(
        tmp_path / "a", build_group_file_content(40, 30), "gzip"
    )
    sparse_path = write_compressed_text(
        tmp_path / "b", build_group_file_content(50, 5), "blocks"
    )
    groups = [
        ("up", "condition", "same", dense_path),
        ("up", "control", "same", sparse_path),
        ("lone", "condition", "x", dense_path),
    ]
    groups += [
        ("down", "condition", "few", sparse_path),
        ("down", "control", "many", dense_path),
    ]
    (tmp_path / "list.tsv").write_text(tsv.format_lines(GROUP_LIST_COLUMNS, groups))
    result_df = archive.compare_group_files(
        spark, "", f"{tmp_path}/out", group_list=f"{tmp_path}/list.tsv"
    )
    assert collect_sorted_rows(
        result_df.select(
            "comparison",
            "motif_alt_id",
            *schemas.CONTINGENCY_COLUMNS,
            "verdict",
            "control_label",
        )
    ) == [
        ("down", None, 5, 45, 30, 10, "depleted", "many"),
        ("up", None, 30, 10, 5, 45, "enriched", "same"),
    ]
    assert len(read_part_lines(tmp_path / "out/results/comparison=lone")) == 1


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-300], lambda data: data[:300] + b"?" + data[301:]]
)
def test_corrupt_file_raises_error_with_file_path(spark, tmp_path, damage):
    path = tmp_path / write_compressed_text(
        tmp_path / "group.tsv", build_group_file_content(500, 100), "blocks", 5000
    )
    # Deliberately truncate or corrupt the file.
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(PythonException, match="while reading file:.*group.tsv.gz"):
        read_region_hits(spark, str(path)).collect()


def test_publishing_copies_parts_and_indexes_verbatim_without_shuffle(spark, tmp_path):
    (tmp_path / "source").mkdir()
    for i, codec in enumerate(["plain", "gzip", "indexed blocks", "indexed blocks"]):
        write_compressed_text(
            tmp_path / f"source/part-{i}", build_group_file_content(50, i), codec
        )
    copy_df = publishing.build_file_copy_plan(
        spark, [(f"file:{tmp_path}/copy", f"{tmp_path}/source")]
    )
    assert "Exchange" not in get_physical_plan(copy_df) and len(copy_df.collect()) == 6
    source_files, copied_files = (
        {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        for name in ("source", "copy")
    )
    assert copied_files == source_files
