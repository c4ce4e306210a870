"""Test that the loose and packed object layouts preserve content and prevent path traversal."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tarnhouse.storage import folders, objects, s3
from tests.support.compare import assert_same_rows
from tests.support.standins import write_files

OBJECT = "object_key string, content binary"
CONTENTS = {
    "empty": b"",
    "_READY": b"\x00\xff\xfe",
    ".lock": b"x",
    "a.gz": b"not zipped",
    "é 100%: [x].csv": b"\r\n",
}


@pytest.fixture(params=["loose", "packed"])
def store(request, lake):
    return replace(lake, pack_objects=request.param == "packed").objects("things")


def test_put_preserves_bytes_and_overwrites_existing_keys(spark, store):
    store.put(spark.createDataFrame(CONTENTS.items(), OBJECT))
    manifest_df = store.put(
        spark.createDataFrame([("empty", b"filled"), ("new", b"1")], OBJECT)
    )
    assert_same_rows(
        store.read(), (CONTENTS | {"empty": b"filled", "new": b"1"}).items()
    )
    assert_same_rows(store.get(manifest_df), [("empty", b"filled"), ("new", b"1")])


def test_arbitrary_keys_round_trip_without_path_traversal(spark, store, tmp_path):
    keys = [
        "../../up",
        "/etc/root",
        "",
        ".",
        "..",
        "a",
        "a/b",
        "a-b",
        "x" * 400,
        "nul\x00",
        "a\tb",
        "é~/+ %.key" * 40,
    ]
    rows = [(key, key.encode()) for key in keys]
    assert_same_rows(store.get(store.put(spark.createDataFrame(rows, OBJECT))), rows)
    assert_same_rows(store.read(), rows)
    assert [path.name for path in tmp_path.iterdir()] == ["bronze"]


def test_files_are_copied_unchanged(spark, store, tmp_path):
    source = write_files(
        tmp_path / "drop", {f"in/{name}": content for name, content in CONTENTS.items()}
    )
    store.copy(
        spark.createDataFrame(
            [(name, f"in/{name}") for name in CONTENTS], ["object_key", "source_key"]
        ),
        source,
    )
    assert_same_rows(store.read(), CONTENTS.items())


def test_reading_uninitialized_store_raises(store):
    with pytest.raises(Exception, match="things"):
        store.read().collect()


def test_path_traversal_fails_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="does not stay inside"):
        objects.put_objects(
            spark.createDataFrame([("../up", b"x")], OBJECT), f"{tmp_path}/zone"
        )
    assert not (tmp_path / "up").exists()


def test_storage_error_fails_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="blocked"):
        objects.put_objects(
            spark.createDataFrame([("blocked/a", b"x")], OBJECT),
            write_files(tmp_path, {"blocked": b""}),
        )


def test_multi_pass_listing_returns_each_object_once(spark, tmp_path):
    files = {
        f"{'busy' if n % 3 else n}/{n % 7}/{n % 5}/_{n}": b"x" * n for n in range(60)
    }
    excluded = {"skipped/a": b"", f"busy/.{'0' * 32}.partial": b"an upload under way"}
    listing_df = objects.list_objects(
        spark, write_files(tmp_path, files | excluded), without=["skipped"], budget=1
    )
    assert_same_rows(
        listing_df.select("object_key", "size_bytes"),
        [(key, len(content)) for key, content in files.items()],
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_blocks_are_line_aligned_and_concatenate_to_original_content(
    spark, tmp_path, block_bytes
):
    files = {
        "empty": b"",
        "open": "é\r\n\n".encode() + b"a long line that spans blocks\nend",
        "closed": b"123456\n" * 3,
    }
    folder = write_files(tmp_path, files)
    blocks_df = objects.get_line_blocks(
        objects.list_objects(spark, folder), folder, block_bytes=block_bytes
    )
    non_empty_blocks = (
        blocks_df.where(F.octet_length("content") > 0).orderBy("block_no").collect()
    )
    for key, content in files.items():
        chunks = [
            block.content for block in non_empty_blocks if block.object_key == key
        ]
        assert b"".join(chunks) == content
        assert all(chunk.endswith(b"\n") for chunk in chunks[:-1])


def test_credentials_propagate_to_hadoop_and_arrow_but_are_hidden_from_repr(spark):
    # Dummy credentials for this test only.
    credentials = s3.S3Credentials(
        "store.example:9000", "made-up-key", "made-up-secret", use_tls=False
    )
    credentials.apply(spark)
    assert folders.get_hadoop_conf(spark).get("fs.s3a.path.style.access") == "true"
    assert s3.get_arrow_options(spark) == {
        "endpoint_override": "store.example:9000",
        "access_key": "made-up-key",
        "secret_key": "made-up-secret",
        "scheme": "http",
    }
    assert "made-up" not in repr(credentials)
