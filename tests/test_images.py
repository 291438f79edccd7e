"""Decoders, resizing and normalisation on images built by the tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from vitrine.operators import images as img


def _pixel(key, y, x, c):
    return (7 * key + 31 * y + 17 * x + 53 * c) % 256


def _image(key=3, w=8, h=6):
    return np.array([[[_pixel(key, y, x, c) for c in range(3)] for x in range(w)] for y in range(h)], dtype=np.uint8)


def _png(pixels: np.ndarray, color: int, filt: int) -> bytes:
    h, w = pixels.shape[:2]
    chans = {0: 1, 2: 3, 4: 2, 6: 4}[color]
    data = pixels.reshape(h, w, chans).astype(np.int32)
    stride = w * chans
    raw = bytearray()
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(h):
        line = data[y].reshape(-1)
        left = np.concatenate([np.zeros(chans, dtype=np.int32), line[:-chans]])
        upleft = np.concatenate([np.zeros(chans, dtype=np.int32), prev[:-chans]])
        if filt == 0:
            f = line
        elif filt == 1:
            f = line - left
        elif filt == 2:
            f = line - prev
        elif filt == 3:
            f = line - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            f = line - pred
        raw.append(filt)
        raw.extend((f & 0xFF).astype(np.uint8).tobytes())
        prev = line

    def chunk(tag, body):
        return struct.pack(">I", len(body)) + tag + body + struct.pack(">I", zlib.crc32(tag + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def _bmp(pixels: np.ndarray) -> bytes:
    h, w = pixels.shape[:2]
    stride = ((w * 24 + 31) // 32) * 4
    rows = b""
    for y in range(h - 1, -1, -1):
        line = pixels[y][:, ::-1].tobytes()
        rows += line + b"\0" * (stride - len(line))
    header = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(rows), 0, 0, 0, 0)
    return b"BM" + struct.pack("<IHHI", 14 + 40 + len(rows), 0, 0, 54) + header + rows


SCAN = "image_path string, category_name string, content binary"


def test_lossless_files_keep_every_pixel(spark):
    px = _image(key=11, w=5, h=3)
    grey = px[:, :, 0]
    rgba = np.concatenate([px, np.full(px.shape[:2] + (1,), 9, np.uint8)], axis=2)
    files = {f"rgb{f}": (_png(px, 2, f), px) for f in range(5)}
    files |= {"grey": (_png(grey, 0, 4), np.repeat(grey[:, :, None], 3, 2)), "alpha": (_png(rgba, 6, 1), px), "bmp": (_bmp(px), px)}
    out = img.decode_images(spark.createDataFrame([(name, "x", body) for name, (body, _) in files.items()], SCAN)).collect()
    assert {r.image_path: (r.width, r.height, bytes(r.data)) for r in out} == {name: (5, 3, want.tobytes()) for name, (_, want) in files.items()}


def _jpeg(spark, pixels):
    """The JVM's own writer makes the file."""
    jvm = spark.sparkContext._jvm
    h, w = pixels.shape[:2]
    image = jvm.java.awt.image.BufferedImage(w, h, 1)
    for y in range(h):
        for x in range(w):
            image.setRGB(x, y, int(pixels[y, x, 0]) << 16 | int(pixels[y, x, 1]) << 8 | int(pixels[y, x, 2]))
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", out)
    return bytes(out.toByteArray())


def test_photos_are_decoded_unless_cut_off(spark):
    y, x = np.mgrid[0:16, 0:24]
    smooth = np.stack([60 + 4 * x, 90 + 5 * y, np.full_like(x, 120)], axis=2).astype(np.uint8)
    body = _jpeg(spark, smooth)
    files = {"whole": body, "zeros": body + b"\0" * 500, "bytes": body + b"\x01" * 9, "cut": body[:-40], "cut zeros": body[:-40] + b"\0" * 500, "empty": b""}
    out = {r.path: r for r in img.decode_photos(spark.createDataFrame(list(files.items()), "path string, content binary")).collect()}
    assert {name for name, r in out.items() if r.ok} == {"whole", "zeros", "bytes"}
    for name in ("whole", "zeros", "bytes"):
        got = np.frombuffer(out[name].data, np.uint8).reshape(16, 24, 3).astype(int)
        assert np.abs(got - smooth).max() <= 12 and np.abs(got - smooth).mean() < 3


def test_folders_are_read_in_place(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "1.png").write_bytes(_png(_image(), 2, 4))
    (tmp_path / "2.jpg").write_bytes(b"no image")
    out = {r.origin.rpartition("/")[2]: r for r in img.read_pixels(spark, str(tmp_path)).collect()}
    assert bytes(out["1.png"].data) == _image().tobytes() and not out["2.jpg"].ok


def _augmented(spark, job, px):
    table = spark.createDataFrame([(f"a/{k}.png", "a", px.shape[1], px.shape[0], px.tobytes(), True) for k in range(12)],
                                  "image_path string, category_name string, width int, height int, data binary, ok boolean")
    params = {r.image_path: r for r in img.with_augment_params(table, 1, 2).collect()}
    return [(params[r.image_path], r) for r in job(table, 1, 2).collect()]


def test_augmentations_match_pixels_worked_one_by_one(spark):
    px = _image(w=9, h=7)
    back = lambda r: np.frombuffer(r.data, np.uint8).reshape(px.shape)
    flips = _augmented(spark, img.augment_flip, px)
    assert all((back(r) == (px[:, ::-1] if p.flipped else px)).all() for p, r in flips) and len({p.flipped for p, _ in flips}) == 2

    def moved(source):
        """Each output pixel from the nearest input pixel of its source, else black."""
        out = np.zeros_like(px)
        for y in range(7):
            for x in range(9):
                sx, sy = source(x - 4, y - 3)
                sx, sy = int(np.floor(sx + 4.5)), int(np.floor(sy + 3.5))
                if 0 <= sx < 9 and 0 <= sy < 7:
                    out[y, x] = px[sy, sx]
        return out

    for p, r in _augmented(spark, img.augment_rotate, px):
        t = np.radians(p.angle)
        assert (back(r) == moved(lambda x, y: (np.cos(t) * x + np.sin(t) * y, -np.sin(t) * x + np.cos(t) * y))).all()
    for p, r in _augmented(spark, img.augment_affine, px):
        dx, dy = round((2 * p.shift_u - 1) * 0.9), round((2 * p.shift_v - 1) * 0.7)
        assert (back(r) == moved(lambda x, y: ((x - dx) / p.scale, (y - dy) / p.scale))).all()
    for p, r in _augmented(spark, img.augment_color, px):
        x = px / 255
        for step in ("bc" if p.brightness_first else "cb"):
            grey = (x @ [0.299, 0.587, 0.114]).mean()
            x = np.clip(x * p.brightness if step == "b" else p.contrast * x + (1 - p.contrast) * grey, 0, 1)
        assert np.allclose(np.array(r.pixels).reshape(px.shape), x, atol=1e-6)


def test_decode_job_reports_bad_files(spark):
    # made-up files for the test: a PNG, a BMP named .jpg, an empty file and a truncated PNG
    good = _png(_image(), 2, 4)
    rows = [("a/1.png", "a", good), ("a/2.jpg", "a", _bmp(_image(key=5))), ("b/3.jpg", "b", b""),
            ("b/4.png", "b", good[:50])]
    scan = spark.createDataFrame(rows, "image_path string, category_name string, content binary")
    out = {r.image_path: r for r in img.decode_images(scan).collect()}
    assert out["a/1.png"].ok and bytes(out["a/1.png"].data) == _image().tobytes()
    assert out["a/2.jpg"].ok and (out["a/2.jpg"].width, out["a/2.jpg"].height) == (8, 6)
    assert not out["b/3.jpg"].ok and not out["b/4.png"].ok and out["b/4.png"].data is None


def test_decoding_shuffles_no_pixels(spark):
    scan = spark.createDataFrame([("c/1.jpg", "c", bytearray(b"no image"), 7), ("c/2.jpg", "c", None, 8)], SCAN + ", label int")
    decoded = img.decode_images(scan, carry=("label",))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Repartition" not in plan
    assert sorted((r.image_path, r.label, r.ok, r.data) for r in decoded.collect()) == [("c/1.jpg", 7, False, None), ("c/2.jpg", 8, False, None)]
