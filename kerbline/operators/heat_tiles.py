"""Render heatmap layers as PNG map tiles, for datasets too large to draw in a browser.

Spark counts points per pixel and replicates each pixel to the tiles that its kernel overlaps. The input for
rendering a tile is bounded by its own pixels plus a margin, regardless of how many crashes it contains.
"""

import struct
import sys
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from kerbline.functions.projections import TILE_PIXELS, map_cell
from kerbline.operators.heat import HEAT_STYLE, HeatStyle
from kerbline.operators.map_grid import cells_within, row_weight, explode_zoom_levels
from kerbline.session import get_shuffle_partitions

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_ZOOMS = range(10, 15)

# Standard heatmap gradient, mapping each intensity stop to an RGB colour.
COLOR_RAMP = {
    0.4: (0, 0, 255),
    0.6: (0, 255, 255),
    0.7: (0, 255, 0),
    0.8: (255, 255, 0),
    1.0: (255, 0, 0),
}


def encode_png(levels: np.ndarray) -> bytes:
    """Encode intensity levels (0 to 255) as a palette PNG in which the level sets both colour and opacity."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    scale = np.linspace(0, 1, 256)
    palette = np.column_stack(
        [
            np.interp(scale, list(COLOR_RAMP), channel)
            for channel in zip(*COLOR_RAMP.values())
        ]
    )
    height, width = levels.shape
    scanlines = np.pad(levels, ((0, 0), (1, 0)))
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0)
            ),
            encode_chunk(b"PLTE", np.rint(palette).astype(np.uint8).tobytes()),
            encode_chunk(b"tRNS", bytes(range(256))),
            encode_chunk(b"IDAT", zlib.compress(scanlines.tobytes())),
            encode_chunk(b"IEND", b""),
        ]
    )


class _TileRenderer(NamedTuple):
    """Renders a tile, drawing each point as a disc of ``radius`` blurred by ``blur`` pixels on each side of its edge."""

    keys: list[str]
    radius: int
    blur: int
    strengths: dict[int, float]

    def paint(self, pixels: pa.Table) -> pa.Table:
        """Return the tile's keys, point count, peak intensity and PNG; ``x`` and ``y`` are relative to its origin."""
        margin = self.radius + self.blur
        x, y, points = (pixels[name].to_numpy() for name in ("x", "y", "points"))
        canvas = np.zeros((TILE_PIXELS + 2 * margin,) * 2)
        canvas[y + margin, x + margin] = points
        distance = np.hypot(*np.ogrid[-margin : margin + 1, -margin : margin + 1])
        falloff = np.clip((margin - distance) / max(2 * self.blur, 1), 0, 1)
        kernel = falloff * falloff * (3 - 2 * falloff)
        blurred = np.fft.irfft2(
            np.fft.rfft2(canvas) * np.fft.rfft2(kernel, canvas.shape), canvas.shape
        )
        intensity = (
            blurred[2 * margin :, 2 * margin :]
            * self.strengths[pixels["zoom"][0].as_py()]
        )
        result = {
            "points": int(canvas[margin:-margin, margin:-margin].sum()),
            "peak_intensity": round(float(intensity.max()), 6),
            "png": encode_png(np.rint(np.clip(intensity, 0, 1) * 255).astype(np.uint8)),
        }
        return pa.table(
            {key: pixels[key][:1] for key in self.keys}
            | {name: [value] for name, value in result.items()}
        )


def render_tiles(
    points: DataFrame,
    group_cols: Sequence[str],
    weight: str | None = None,
    zooms: Sequence[int] = TILE_ZOOMS,
    style: HeatStyle = HEAT_STYLE,
) -> DataFrame:
    """Render a 256x256 ``png`` for each layer, zoom and tile with non-zero intensity."""
    margin = style.radius + style.blur
    max_zoom_pixels = points.groupBy(
        *group_cols, *map_cell(max(zooms), 1, "pixel")
    ).agg(F.sum(row_weight(weight)).alias("points"))
    pixel_groups = explode_zoom_levels(max_zoom_pixels, zooms, "pixel").groupBy(
        *group_cols, "zoom", "pixel_x", "pixel_y"
    )
    pixels = pixel_groups.agg(F.sum("points").alias("points"))
    for axis in ("x", "y"):
        pixel = col(f"pixel_{axis}")
        pixels = pixels.withColumn(
            f"tile_{axis}", explode(cells_within(pixel, margin, TILE_PIXELS))
        )
        pixels = pixels.withColumn(axis, pixel - col(f"tile_{axis}") * TILE_PIXELS)

    keys = [*group_cols, "zoom", "tile_x", "tile_y"]
    renderer = _TileRenderer(
        keys, style.radius, style.blur, {zoom: style.strength(zoom) for zoom in zooms}
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in pixels.select(*keys).dtypes
    )
    # Rendering is CPU-heavy relative to its input size, so fix the partition count to prevent AQE coalescing.
    tiles = pixels.select(*keys, "x", "y", "points").repartition(
        get_shuffle_partitions(points.sparkSession), *keys
    )
    schema = f"{key_schema}, points bigint, peak_intensity double, png binary"
    rendered = tiles.groupBy(*keys).applyInArrow(
        lambda tile: renderer.paint(tile), schema
    )
    return rendered.filter(col("peak_intensity") > 0)
