"""Converters from uploaded bytes to Markdown."""

import io
from importlib import metadata

from quizmill.operators.conversion import Converted, Converter, NamedConverter


def _read_text_layer(content: bytes) -> str:
    signature, newline, pages = content.decode().partition("\n")
    if not signature.startswith("%PDF-") or not newline:
        raise ValueError("the file does not start with a %PDF- line")
    return pages.replace("\f", "\n\n")


# Handles files made of a ``%PDF-`` line followed by UTF-8 pages separated by form feeds. Conversion
# is as cheap as reading the files, so tasks are sized like those of a plain file scan.
text_layer_converter = NamedConverter(
    lambda: _read_text_layer,
    "text-layer",
    "1",
    bytes_per_task=2**27,
    files_per_task=2**17,
)


def _encode_png(image) -> bytes:
    buffer = io.BytesIO()
    image.save(buffer, format="PNG")
    return buffer.getvalue()


def _load_layout_converter() -> Converter:
    try:
        from marker import models, output
        from marker.converters import pdf
    except ImportError as exc:
        raise RuntimeError("converting scans needs the marker-pdf package") from exc
    pdf_converter = pdf.PdfConverter(models.create_model_dict())

    def convert(content: bytes) -> Converted:
        markdown, _, images = output.text_from_rendered(
            pdf_converter(io.BytesIO(content))
        )
        return Converted(
            markdown, {name: _encode_png(image) for name, image in images.items()}
        )

    return convert


def _installed_version(package: str) -> str:
    try:
        return metadata.version(package)
    except metadata.PackageNotFoundError:
        return "unknown"


# Handles scanned PDFs: recognises layout, text and formulas and extracts figures. Executors need
# the ``marker-pdf`` package and its model weights. If it is not installed on the driver, set the
# version with ``dataclasses.replace``; otherwise upgrades are not detected.
layout_converter = NamedConverter(
    _load_layout_converter,
    "layout",
    _installed_version("marker-pdf"),
    seconds_per_file=1800,
)
