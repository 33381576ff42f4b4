"""The prompt that asks a model to solve and label one question."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported placeholders are {content}, {options} and {figure_hint}. Double any literal braces.
TEMPLATE = r"""Bạn là giáo viên Toán, chuyên giải bài trắc nghiệm. Hãy chọn phương án đúng.
{figure_hint}
Đề bài: {content}
Phương án: {options}

Chỉ trả lời bằng đúng một đối tượng JSON, không viết gì thêm, với bốn khóa:
- "correct_answer": chữ cái của phương án bạn chọn;
- "answer_explanation": lời giải từng bước;
- "difficulty_level": "Dễ", "Trung bình" hoặc "Khó";
- "category": "Hình học" hoặc "Đại số".
Hãy nhân đôi mọi dấu gạch chéo ngược của LaTeX, chẳng hạn viết \\sqrt{{2}}."""

# In English: "Figures are attached to this question; use what they show."
FIGURE_HINT = "Bài này có hình vẽ đính kèm; hãy dùng các dữ kiện trong ảnh.\n"


def build_prompt(
    content: Column, options: Column, has_figures: Column, template: str = TEMPLATE
) -> Column:
    """Render the template. Content and options are inserted verbatim, never scanned for placeholders."""
    fields = {
        "content": content,
        "options": F.coalesce(options, F.lit("{}")),
        "figure_hint": F.when(has_figures, FIGURE_HINT),
    }
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field is not None:
            parts.append(fields[field])
    return F.concat_ws("", *parts)
