"""Object keys, URIs and destinations.

Layout of a delivered message: ``<prefix>/dt=<local day>/<message_id>/<file>`` next to
``<prefix>/dt=<local day>/<message_id>/_manifest.json``. Keys drop empty segments, so stray,
leading, trailing or doubled slashes vanish. An object key is at most 1,024 UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maillake.functions.names import MANIFEST_NAME

#: The object store's limit on a whole key, in UTF-8 bytes.
MAX_KEY_BYTES = 1024

#: Scheme of object-store locations.
S3_SCHEME = "s3://"

#: A prefix may not contain these (nor a backslash or an ASCII control character).
FORBIDDEN_PREFIX_CHARS = '?#%{}^[]<>~|"`'

_BAD_PREFIX = r"[?#%{}^\[\]<>~|\"`\\\x00-\x1f\x7f]"


def join_key(*segments: Column) -> Column:
    """Join segments with ``/``, dropping empty segments."""
    parts = F.split(F.concat_ws("/", *segments), "/", -1)
    return F.array_join(F.filter(parts, lambda p: p != F.lit("")), "/")


def normalize_key(path: Column) -> Column:
    """A key with empty segments removed."""
    return join_key(path)


def is_s3(location: Column) -> Column:
    return F.coalesce(location.startswith(S3_SCHEME), F.lit(False))


def s3_bucket(uri: Column) -> Column:
    """Text between ``s3://`` and the next ``/``; URIs are split as plain text."""
    return F.regexp_extract(uri, r"^s3://([^/]*)", 1)


def s3_rest(uri: Column) -> Column:
    """Everything after the bucket of an ``s3://`` URI (may be empty)."""
    return F.regexp_extract(uri, r"^s3://[^/]*/?(.*)\z", 1)


def destination_prefix(destination: Column) -> Column:
    """The key prefix inside the bucket, normalized; for a folder, the normalized folder path."""
    return F.when(is_s3(destination), normalize_key(s3_rest(destination))).otherwise(
        normalize_key(destination)
    )


def normalized_destination(destination: Column) -> Column:
    """Destination with slashes collapsed and no trailing slash."""
    return F.when(
        is_s3(destination),
        F.concat(F.lit(S3_SCHEME), join_key(s3_bucket(destination), s3_rest(destination))),
    ).otherwise(F.concat(F.lit("/"), normalize_key(destination)))


def bad_prefix(destination: Column) -> Column:
    """An object-store destination whose prefix has URL-hostile, backslash or control characters,
    or whose bucket is empty."""
    return is_s3(destination) & (
        s3_rest(destination).rlike(_BAD_PREFIX) | (s3_bucket(destination) == F.lit(""))
    )


def message_key(destination: Column, day: Column, message_id: Column, name: Column) -> Column:
    """Key of a file of a message: bare key for the object store, absolute path for a folder."""
    key = join_key(
        destination_prefix(destination),
        F.concat(F.lit("dt="), day.cast("string")),
        message_id,
        name,
    )
    return F.when(is_s3(destination), key).otherwise(F.concat(F.lit("/"), key))


def location(destination: Column, key: Column) -> Column:
    """Full location of a key: ``s3://<bucket>/<key>``, or the absolute path for a folder."""
    return F.when(
        is_s3(destination), F.concat(F.lit(S3_SCHEME), s3_bucket(destination), F.lit("/"), key)
    ).otherwise(key)


def manifest_location(destination: Column, day: Column, message_id: Column) -> Column:
    """Full location of a message's manifest."""
    return location(destination, message_key(destination, day, message_id, F.lit(MANIFEST_NAME)))


def file_location(manifest_path: Column, file_path: Column) -> Column:
    """Full location of a manifest's file entry.

    For an ``s3://`` manifest the key is normalized and anchored to the manifest's own bucket;
    otherwise the stored path is used verbatim. An empty key gives null.
    """
    key = normalize_key(file_path)
    return F.when(
        is_s3(manifest_path),
        F.when(
            (key != F.lit("")) & (s3_bucket(manifest_path) != F.lit("")),
            F.concat(F.lit(S3_SCHEME), s3_bucket(manifest_path), F.lit("/"), key),
        ),
    ).otherwise(file_path)


_LAYOUT = r"^(.*)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/_manifest\.json\z"


def manifest_dest_root(manifest_path: Column) -> Column:
    """Destination part of a manifest location, before ``/dt=``, normalized."""
    root = F.regexp_extract(manifest_path, _LAYOUT, 1)
    return F.when(manifest_path.rlike(_LAYOUT), normalized_destination(root))


def manifest_folder_root(manifest_path: Column) -> Column:
    """Destination part of a manifest location, before ``/dt=``, as it is written there."""
    return F.when(manifest_path.rlike(_LAYOUT), F.regexp_extract(manifest_path, _LAYOUT, 1))


def manifest_day(manifest_path: Column) -> Column:
    """The date in a manifest location's ``dt=`` folder."""
    return F.when(
        manifest_path.rlike(_LAYOUT), F.try_to_date(F.regexp_extract(manifest_path, _LAYOUT, 2))
    )


def manifest_folder_id(manifest_path: Column) -> Column:
    """The message id folder of a manifest location."""
    return F.when(manifest_path.rlike(_LAYOUT), F.regexp_extract(manifest_path, _LAYOUT, 3))
