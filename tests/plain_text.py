"""Pure-Python reference implementations of text normalization and chunking, used to verify the library."""

import re
import unicodedata


def split_code(text: str) -> tuple[list[str], list[dict]]:
    prose, blocks, block = [], [], None
    for line in (line.removesuffix("\r") for line in text.split("\n")):
        if not line.startswith("```"):
            (prose if block is None else block["code"]).append(line)
        elif block is None:
            block = {
                "language": line[3:].strip(" ") or None,
                "code": [],
                "closed": False,
            }
            blocks.append(block)
        else:
            block["closed"], block = True, None
    return prose, [{**block, "code": "\n".join(block["code"])} for block in blocks]


def _is_dropped(character: str) -> bool:
    code_point = ord(character)
    is_emoji = (
        0x1F000 <= code_point <= 0x1FAFF
        or 0x2600 <= code_point <= 0x27BF
        or code_point in (0xFE0F, 0x200D)
    )
    return is_emoji or (unicodedata.category(character) == "Cc" and character != "\n")


def _is_standalone_line(line: str) -> bool:
    return not line or bool(re.match(r"(#+|-|\*|[0-9]+\.) ", line))


def normalize(text: str) -> str:
    text = "\n".join(split_code(text)[0])
    text = re.sub(
        r"<(script|style)(?:[\s/][^>]*)?>.*?</\1\s*>",
        "",
        text,
        flags=re.I | re.S | re.A,
    )
    text = unicodedata.normalize(
        "NFKC", re.sub(r"</?[A-Za-z][^>]*>", "", text)
    ).replace("\t", " ")
    lines = []
    for line in "".join(
        character for character in text if not _is_dropped(character)
    ).split("\n"):
        line = re.sub(r"\[([^\[\]]*)\]\(([^()]*)\)", r"\1 (\2)", line).lstrip("> ")
        line = " ".join(filter(None, line.split(" ")))
        if len(line) < 3 or not set(line) <= set("-=*_"):
            lines.append(line)
    joined = ""
    for line, next_line in zip(lines, [*lines[1:], ""]):
        should_join = (
            len(line) < 40
            and not _is_standalone_line(line)
            and not _is_standalone_line(next_line)
        )
        joined += line + (" " if should_join else "\n")
    return re.sub("\n{3,}", "\n\n", joined).strip("\n")


def chunk_spans(
    text: str, size: int = 3600, overlap: int = 540
) -> list[tuple[int, int]]:
    def is_boundary(offset: int) -> bool:
        return text[offset - 1] == "\n" or text[max(offset - 2, 0) : offset] in (
            ". ",
            "! ",
            "? ",
        )

    spans, start = [], 0
    while len(text) - start > size:
        end = next(
            filter(is_boundary, range(start + size, start + overlap, -1)), start + size
        )
        spans.append((start, end))
        start = next(filter(is_boundary, range(end - overlap, end)), end - overlap)
    return [*spans, (start, len(text))] if text else []


def gold_chunks(documents: list[dict]) -> dict[str, str]:
    """Normalize and chunk assembled documents, returning the chunk text keyed by `chunk_uid`."""
    texts = {document["doc_uid"]: normalize(document["text"]) for document in documents}
    return {
        f"{uid}#{index}": text[start:end]
        for uid, text in texts.items()
        for index, (start, end) in enumerate(chunk_spans(text))
    }
