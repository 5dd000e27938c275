"""The standard questionnaire, for CSV files that come without lookup tables."""

from formlearn.codebook import Codebook, Question
from formlearn.schema import TEXTS

# Maps each survey column to its header in the form's CSV export.
HEADERS = {
    "student_id": "student_id",
    "use_text": "In your own words, what kinds of tasks would you use this model for?",
    "academic_rating": "How likely are you to use this model for academic tasks?",
    "best_tasks": (
        "Which types of tasks do you feel this model handles best? (Select all that apply.)"
    ),
    "subopt_rating": (
        "Based on your experience, how often has this model given you a response that felt "
        "suboptimal?"
    ),
    "subopt_tasks": (
        "For which types of tasks do you feel this model tends to give suboptimal responses? "
        "(Select all that apply.)"
    ),
    "subopt_text": (
        "Think of one task where this model gave you a suboptimal response. What did the response "
        "look like, and why did you find it suboptimal?"
    ),
    "references_rating": (
        "How often do you expect this model to provide responses with references or supporting "
        "evidence?"
    ),
    "verify_rating": "How often do you verify this model's responses?",
    "verify_text": "When you verify a response from this model, how do you usually go about it?",
    "label": "label",
}

# Options for both multi-select questions; the fourth to seventh are the basic options.
OPTIONS = (
    "Brainstorming or generating creative ideas",
    "Converting content between formats (e.g. LaTeX)",
    "Drafting professional text (e.g. emails, résumés)",
    "Math computations",
    "Writing or debugging code",
    "Data processing or analysis",
    "Explaining complex concepts simply",
    "Writing or editing essays/reports",
)

STANDARD_CODEBOOK = Codebook(
    options=OPTIONS,
    basic_options=OPTIONS[3:7],
    questions=[
        Question(name, header, name not in TEXTS) for name, header in HEADERS.items()
    ],
)
