"""Labels, defaults and size limits for the question bank."""

# Option labels of a multiple-choice question.
ANSWER_LETTERS = ("A", "B", "C", "D")

# Subject categories: algebra (the default) and geometry.
ALGEBRA = "Đại số"
GEOMETRY = "Hình học"
CATEGORIES = (ALGEBRA, GEOMETRY)

# Difficulty labels: easy, medium, hard and very hard.
DIFFICULTIES = ("Dễ", "Trung bình", "Khó", "Rất khó")

# Report labels: unclassified, correct and incorrect.
UNCLASSIFIED = "Chưa phân loại"
CORRECT_LABEL = "Đúng"
INCORRECT_LABEL = "Sai"

# Defaults for values missing from a paper's header.
DEFAULT_YEAR = "2025"
DEFAULT_TOTAL_QUESTIONS = 50

# Allowed file types and maximum size of uploads for conversion.
UPLOAD_EXTENSIONS = (".pdf",)
MAX_UPLOAD_BYTES = 50 * 1024 * 1024

# Size limits of the bank's columns.
MAX_TEXT_BYTES = 65_535
MAX_ANSWER_CHARS = 1
MAX_DIFFICULTY_CHARS = 50
MAX_CODE_CHARS = 50
MAX_YEAR_CHARS = 20

# Keys expected in a model's JSON reply.
REPLY_KEYS = ("correct_answer", "answer_explanation", "difficulty_level", "category")

# Question columns populated from a model's reply, and the full set written by a model run.
REPLY_COLUMNS = ("ai_answer", "answer_explanation", "difficulty_level", "category")
MODEL_COLUMNS = (*REPLY_COLUMNS, "prompt")
