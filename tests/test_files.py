"""File systems that tasks open for paths and URIs; no store is contacted."""

from __future__ import annotations

from pyarrow import fs

from weekpulse.sources.files import open_storage, storage_opener

STORE = {"endpoint": "http://store.example:9000", "endpoint.region": "here", "access.key": "made-up", "secret.key": "made-up", "path.style.access": "true"}


def test_object_store_uris_open_with_the_session_settings():
    files, path = open_storage("s3a://lake/zones/archive", STORE)
    assert path == "lake/zones/archive" and files.region == "here"
    assert files == fs.S3FileSystem(access_key="made-up", secret_key="made-up", region="here", endpoint_override="store.example:9000", scheme="http")
    assert files != open_storage("s3a://lake/zones/archive", STORE | {"endpoint": "other.example"})[0]


def test_local_paths_open_in_every_spelling(spark, tmp_path):
    (tmp_path / "a b.txt").write_text("text")
    storage = storage_opener(spark)
    for uri in (str(tmp_path / "a b.txt"), f"file:{tmp_path}/a%20b.txt", f"file://{tmp_path}/a%20b.txt"):
        files, path = storage(uri)
        assert files.open_input_file(path).read() == b"text"
