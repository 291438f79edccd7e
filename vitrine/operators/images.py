"""Image-table jobs: decode, resize, normalise, augment, encode.

Every step runs per image inside ``mapInArrow`` tasks over Arrow batches, and
any chain of steps is fused into one task so that pixel tensors never cross a
shuffle. Files are decoded by Spark's ``image`` data source, which takes the
format (JPEG, PNG, BMP, GIF, TIFF) from their bytes. Random augmentation parameters are columns drawn from seeded hashes of
(seed, epoch, image_path), so a retried task produces the same pixels.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import imaging
from vitrine.functions.rand import uniform, uniform_between
from vitrine.operators.knn import spread
from vitrine.session import fresh_folder, ship_package
from vitrine.sources.files import file_system

DECODED_SCHEMA = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("ok", T.BooleanType()),
])
#: The table of names in a folder of staged files; hidden from the readers of images.
NAMES = "_names.arrow"
#: Images whose pixels or tensors a task holds at once.
SLICE = 128


# ------------------------------------------------------------------ decode

def _stage_kernel(folder: str):
    """Write each content as a file, and what belongs to it in a table beside the files of the task."""
    def run(batches):
        system, root = file_system(folder)
        part, names, count = f"part-{uuid.uuid4().hex}", [], 0
        system.create_dir(f"{root}/{part}", recursive=True)
        for batch in batches:
            names.append(batch.drop_columns(["content"]))
            for content in batch.column("content"):
                with system.open_output_stream(f"{root}/{part}/{count}.img") as out:
                    out.write(content.as_py() or b"\0")  # readers skip empty files
                count += 1
        if count:
            with system.open_output_stream(f"{root}/{part}/{NAMES}") as out, pa.ipc.new_file(out, names[0].schema) as table:
                for batch in names:
                    table.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.string())], names=["part"])
    return run


def _named_kernel(folder: str, columns: list[str]):
    """Decoded pixels with the columns that were staged with their files, so pixels need no join."""
    def run(batches):
        system, root = file_system(folder)
        part, table = None, None
        for batch in _bgr_kernel(batches):
            names = []
            for i, origin in enumerate(batch.column("origin").to_pylist()):
                held, file = origin.split("/")[-2:]
                if held != part:
                    with system.open_input_file(f"{root}/{held}/{NAMES}") as source:
                        part, table = held, pa.ipc.open_file(source).read_all()
                names.append(table.slice(int(file.removesuffix(".img")), 1))
            found = pa.concat_tables(names).combine_chunks() if names else None
            if found is not None:
                pixels = [batch.column(name) for name in ("width", "height", "data", "ok")]
                yield pa.RecordBatch.from_arrays(
                    [found.column(name).chunk(0) for name in columns] + pixels, names=columns + ["width", "height", "data", "ok"])
    return run


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Rows of grey, BGR or BGRA pixels as RGB; an alpha channel is dropped, not blended."""
    return np.ascontiguousarray(pixels[:, :, [0, 0, 0] if pixels.shape[2] == 1 else [2, 1, 0]])


def _bgr_kernel(batches):
    for batch in (whole.slice(start, SLICE) for whole in batches for start in range(0, whole.num_rows, SLICE)):
        out = []
        for h, w, c, d in zip(*(batch.column(name).to_pylist() for name in ("height", "width", "nChannels", "data"))):
            ok = bool(d) and (h or 0) > 0 and (w or 0) > 0 and c in (1, 3, 4)
            out.append((w, h, to_rgb(np.frombuffer(d, dtype=np.uint8).reshape(h, w, c)).tobytes(), True) if ok else (None, None, None, False))
        types = [pa.int32(), pa.int32(), pa.binary(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("origin"), *(pa.array(values, kind) for values, kind in zip(zip(*out), types))],
            names=["origin", "width", "height", "data", "ok"])


def read_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of image files where it lies, sub-folders included: ``origin, width, height, data, ok``.

    ``origin`` is the file's location. Files that no reader takes have ``ok`` false.
    """
    ship_package(spark)
    return _raw_images(spark, folder).mapInArrow(_bgr_kernel, "origin string, width int, height int, data binary, ok boolean")


def _raw_images(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    images = spark.read.format("image").option("dropInvalid", False).option("recursiveFileLookup", True).load(folders)
    return images.select("image.origin", "image.height", "image.width", "image.nChannels", "image.data")


def format_of(content) -> F.Column:
    """Image format from the leading bytes, as a SQL expression (no Python)."""
    head = F.hex(F.substring(content, 1, 8))
    return (
        F.when(content.isNull() | (F.length(content) == 0), "empty")
        .when(head.startswith("89504E470D0A1A0A"), "png")
        .when(head.startswith("424D"), "bmp")
        .when(head.startswith("FFD8FF"), "jpeg")
        .when(head.startswith("474946383761") | head.startswith("474946383961"), "gif")
        .when(head.startswith("49492A00") | head.startswith("4D4D002A"), "tiff")
        .otherwise("unknown")
    )


def decode_images(scan: DataFrame, staging: str | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode every scanned file (``image_path, category_name, content``) to RGB bytes.

    One row per input: ``width, height, data`` (height*width*3 bytes, row-major,
    R,G,B per pixel) and ``ok``; undecodable files keep ``ok`` false with null
    pixels, so they can be reported. Columns named in ``carry`` are kept. Contents
    are written as files for the readers of ``read_pixels``, their names beside
    them, so that no pixels are shuffled; a folder that exists on disk is better
    read there at once.
    """
    spark = scan.sparkSession
    ship_package(spark)
    folder = staging or fresh_folder(spark, "decode-staging")
    names = ["image_path", "category_name", *carry]
    parts = [r["part"] for r in spread(scan.select(*names, "content")).mapInArrow(_stage_kernel(folder), "part string").collect()]
    schema = T.StructType([scan.schema[name] for name in names] + DECODED_SCHEMA.fields[2:])
    if not parts:
        return spark.createDataFrame([], schema)
    return _raw_images(spark, [f"{folder}/{part}" for part in parts]).mapInArrow(_named_kernel(folder, names), schema)


def decode_photos(photos: DataFrame) -> DataFrame:
    """RGB pixels of a photo listing (``path, content``): ``path, width, height, data, ok``.

    A JPEG file without an end mark was cut off, and its readers would fill the
    rest with grey: such files are reported as broken, like unreadable ones. The
    mark may be followed by any number of zeros or a few other bytes.
    """
    content = F.col("content")
    filled = F.rtrim(F.hex(content), F.lit("0"))
    ended = (filled.endswith("FFD9") & (F.length(filled) % 2 == 0)) | F.hex(F.substring(content, -64, 64)).rlike("^(?:..)*FFD9")
    cut = (format_of(content) == "jpeg") & ~ended
    rows = photos.select(F.col("path").alias("image_path"), F.lit("").alias("category_name"),
                         F.when(~cut, content).alias("content"))
    return decode_images(rows).select(F.col("image_path").alias("path"), "width", "height", "data", "ok")


# ---------------------------------------------------------- pixel chains

def _pixels(row_data: bytes, w: int, h: int) -> np.ndarray:
    return np.frombuffer(row_data, dtype=np.uint8).reshape(h, w, 3)


def float_lists(values: list) -> pa.Array:
    """An Arrow ``list<float>`` column straight from NumPy arrays (``None`` for a null row)."""
    lengths = np.array([0 if v is None else np.asarray(v).size for v in values], dtype=np.int64)
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.asarray(v, dtype=np.float32).ravel() for v in values if v is not None]
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.float32)
    mask = pa.array([v is None for v in values], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.float32()), mask=mask)


def _column(values: list, typ: pa.DataType) -> pa.Array:
    if typ == pa.list_(pa.float32()):
        return float_lists(values)
    return pa.array(values, typ)


def _map_kernel(step, out_fields: list[tuple[str, pa.DataType]], param_cols: list[str]):
    """Apply ``step(pixels, params) -> dict`` to every decoded row, ``SLICE`` rows at a time."""
    def run(batches):
        for batch in (whole.slice(start, SLICE) for whole in batches for start in range(0, whole.num_rows, SLICE)):
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names if name != "data"}
            datas = batch.column("data").to_pylist()
            outs = {name: [] for name, _ in out_fields}
            for i in range(batch.num_rows):
                px = _pixels(datas[i], cols["width"][i], cols["height"][i])
                params = {p: cols[p][i] for p in param_cols}
                res = step(px, params)
                for name, _ in out_fields:
                    if name in res:
                        outs[name].append(res[name])
                    elif name == "data":
                        outs[name].append(datas[i])
                    else:
                        outs[name].append(cols[name][i])
            yield pa.RecordBatch.from_arrays([_column(outs[n], t) for n, t in out_fields],
                                             names=[n for n, _ in out_fields])
    return run


def _apply(decoded: DataFrame, step, out_fields, param_cols=()) -> DataFrame:
    ship_package(decoded.sparkSession)
    spark_types = {pa.string(): T.StringType(), pa.int32(): T.IntegerType(), pa.binary(): T.BinaryType(),
                   pa.bool_(): T.BooleanType(), pa.float64(): T.DoubleType(),
                   pa.list_(pa.float32()): T.ArrayType(T.FloatType())}
    schema = T.StructType([T.StructField(n, spark_types[t]) for n, t in out_fields])
    cols = ["image_path", "width", "height", "data"] + [c for c in decoded.columns
                                                         if c not in ("image_path", "width", "height", "data", "content")]
    ok = decoded.where(F.col("ok")) if "ok" in decoded.columns else decoded
    return ok.select(*cols).mapInArrow(_map_kernel(step, out_fields, list(param_cols)), schema)


def resize_images(decoded: DataFrame, size: int = imaging.IMAGE_SIZE, carry: tuple = ()) -> DataFrame:
    """Decodable images resized to ``size x size`` RGB bytes, with the columns ``carry`` (names and Arrow types)."""
    def step(px, _):
        out = imaging.resize(px, size, size)
        return {"width": size, "height": size, "data": out.tobytes()}
    return _apply(decoded, step, [("image_path", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
                                  ("data", pa.binary()), *carry])


def normalize_images(decoded: DataFrame) -> DataFrame:
    """Channel-first normalised float tensors at each image's own size."""
    def step(px, _):
        return {"tensor": imaging.normalize(px)}
    return _apply(decoded, step, [("image_path", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
                                  ("tensor", pa.list_(pa.float32()))])


def denormalize_tensors(tensors: DataFrame) -> DataFrame:
    """Channel-last values in [0, 1] from channel-first tensors (``image_path, width, height, tensor``)."""
    def run(batches):
        for batch in batches:
            paths = batch.column("image_path").to_pylist()
            ws = batch.column("width").to_pylist()
            hs = batch.column("height").to_pylist()
            tens = [None if v is None else v.values.to_numpy(zero_copy_only=False)
                    for v in batch.column("tensor")]
            pixels = []
            for w, h, t in zip(ws, hs, tens):
                arr = np.asarray(t, dtype=np.float32).reshape(3, h, w)
                pixels.append(imaging.denormalize(arr).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(ws, pa.int32()), pa.array(hs, pa.int32()),
                 float_lists(pixels)], names=["image_path", "width", "height", "pixels"])
    ship_package(tensors.sparkSession)
    schema = T.StructType([T.StructField("image_path", T.StringType()), T.StructField("width", T.IntegerType()),
                           T.StructField("height", T.IntegerType()),
                           T.StructField("pixels", T.ArrayType(T.FloatType()))])
    return tensors.select("image_path", "width", "height", "tensor").mapInArrow(run, schema)


def eval_preprocess(decoded: DataFrame, size: int = imaging.IMAGE_SIZE) -> DataFrame:
    """Resize then normalise, fused in one task: ``image_path, category_name, tensor``."""
    def step(px, _):
        return {"tensor": imaging.normalize(imaging.resize(px, size, size))}
    return _apply(decoded, step, [("image_path", pa.string()), ("category_name", pa.string()),
                                  ("tensor", pa.list_(pa.float32()))])


# ----------------------------------------------------------- augmentation

def with_augment_params(decoded: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Seeded per-image parameters for flip, rotation, colour and affine steps."""
    def u(step):
        return uniform(seed, F.lit(epoch), F.col("image_path"), F.lit(step))
    return (
        decoded.withColumn("flipped", u("flip") < 0.5)
        .withColumn("angle", uniform_between(seed, -10.0, 10.0, F.lit(epoch), F.col("image_path"), F.lit("rotate")))
        .withColumn("brightness", uniform_between(seed, 0.8, 1.2, F.lit(epoch), F.col("image_path"), F.lit("brightness")))
        .withColumn("contrast", uniform_between(seed, 0.8, 1.2, F.lit(epoch), F.col("image_path"), F.lit("contrast")))
        .withColumn("brightness_first", u("order") < 0.5)
        .withColumn("shift_u", u("shift_x"))
        .withColumn("shift_v", u("shift_y"))
        .withColumn("scale", uniform_between(seed, 0.9, 1.1, F.lit(epoch), F.col("image_path"), F.lit("scale")))
    )


def _shift(frac: float, size: int) -> int:
    limit = 0.1 * size
    return int(round((2.0 * frac - 1.0) * limit))


def augment_flip(decoded: DataFrame, seed: int, epoch: int) -> DataFrame:
    def step(px, p):
        out = imaging.flip(px) if p["flipped"] else px
        return {"data": out.tobytes()}
    return _apply(with_augment_params(decoded, seed, epoch), step,
                  [("image_path", pa.string()), ("flipped", pa.bool_()), ("width", pa.int32()),
                   ("height", pa.int32()), ("data", pa.binary())], ["flipped"])


def augment_rotate(decoded: DataFrame, seed: int, epoch: int) -> DataFrame:
    def step(px, p):
        return {"data": imaging.rotate(px, p["angle"]).tobytes()}
    return _apply(with_augment_params(decoded, seed, epoch), step,
                  [("image_path", pa.string()), ("angle", pa.float64()), ("width", pa.int32()),
                   ("height", pa.int32()), ("data", pa.binary())], ["angle"])


def augment_color(decoded: DataFrame, seed: int, epoch: int) -> DataFrame:
    def step(px, p):
        out = imaging.adjust_color(px.astype(np.float64) / 255.0, p["brightness"], p["contrast"], p["brightness_first"])
        return {"pixels": out.astype(np.float32)}
    return _apply(with_augment_params(decoded, seed, epoch), step,
                  [("image_path", pa.string()), ("brightness", pa.float64()), ("contrast", pa.float64()),
                   ("brightness_first", pa.bool_()), ("pixels", pa.list_(pa.float32()))],
                  ["brightness", "contrast", "brightness_first"])


def augment_affine(decoded: DataFrame, seed: int, epoch: int) -> DataFrame:
    def step(px, p):
        h, w = px.shape[:2]
        out = imaging.affine(px, _shift(p["shift_u"], w), _shift(p["shift_v"], h), p["scale"])
        return {"data": out.tobytes()}
    return _apply(with_augment_params(decoded, seed, epoch), step,
                  [("image_path", pa.string()), ("scale", pa.float64()), ("width", pa.int32()),
                   ("height", pa.int32()), ("data", pa.binary())], ["shift_u", "shift_v", "scale"])


def train_preprocess(decoded: DataFrame, seed: int, epoch: int, size: int = imaging.IMAGE_SIZE) -> DataFrame:
    """Resize -> flip -> rotate -> colour -> affine -> normalise, fused in one task."""
    def step(px, p):
        x = imaging.resize(px, size, size)
        if p["flipped"]:
            x = imaging.flip(x)
        x = imaging.rotate(x, p["angle"])
        f = imaging.adjust_color(x.astype(np.float64) / 255.0, p["brightness"], p["contrast"], p["brightness_first"])
        x = np.clip(np.floor(f * 255.0 + 0.5), 0, 255).astype(np.uint8)
        x = imaging.affine(x, _shift(p["shift_u"], size), _shift(p["shift_v"], size), p["scale"])
        return {"tensor": imaging.normalize(x)}
    return _apply(with_augment_params(decoded, seed, epoch), step,
                  [("image_path", pa.string()), ("category_name", pa.string()), ("tensor", pa.list_(pa.float32()))],
                  ["flipped", "angle", "brightness", "contrast", "brightness_first", "shift_u", "shift_v", "scale"])


# ---------------------------------------------------------------- encode

def _encode_kernel(make_encoder, size: int, batch_size: int, preprocess: bool):
    def run(batches):
        encode = make_encoder()
        # a slice of tensors at a time: a whole Arrow batch of them would take gigabytes
        for batch in (whole.slice(start, batch_size) for whole in batches for start in range(0, whole.num_rows, batch_size)):
            paths = batch.column("image_path").to_pylist()
            cats = batch.column("category_name").to_pylist()
            if preprocess:
                ws = batch.column("width").to_pylist()
                hs = batch.column("height").to_pylist()
                datas = batch.column("data").to_pylist()
                tensors = [imaging.normalize(imaging.resize(_pixels(d, w, h), size, size))
                           for d, w, h in zip(datas, ws, hs)]
            else:
                tensors = [v.values.to_numpy(zero_copy_only=False).reshape(3, size, size)
                           for v in batch.column("tensor")]
            feats = list(np.asarray(encode(np.stack(tensors)), dtype=np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(cats, pa.string()), float_lists(feats)],
                names=["image_path", "category_name", "features"])
    return run


def extract_features(images: DataFrame, make_encoder, size: int = imaging.IMAGE_SIZE, batch_size: int = SLICE) -> DataFrame:
    """Run a frozen encoder over images in slices of ``batch_size``.

    ``images`` holds decoded rows (``data, width, height``: preprocessing is
    fused into the same task) or preprocessed ``tensor`` rows.
    ``make_encoder()`` is called once per task and returns
    ``batch (n, 3, size, size) -> features (n, D)``; features are not normalised.
    """
    ship_package(images.sparkSession)
    preprocess = "tensor" not in images.columns
    rows = images.where(F.col("ok")) if "ok" in images.columns else images
    cols = ["image_path", "category_name"] + (["width", "height", "data"] if preprocess else ["tensor"])
    schema = T.StructType([T.StructField("image_path", T.StringType()), T.StructField("category_name", T.StringType()),
                           T.StructField("features", T.ArrayType(T.FloatType()))])
    return rows.select(*cols).mapInArrow(_encode_kernel(make_encoder, size, batch_size, preprocess), schema)
