"""Rule sets of the job-postings flow, kept as plain data.

Every rule set is an argument of the functions that use it, so a caller can
pass its own; these are the defaults. The values below must stay as they are
for the published results to hold.
"""

from __future__ import annotations

# Crawl scope. The table board lists one page per functional area; the card
# board lists pages 1..3 of each category.
TABLE_BOARD = "vacancynet"
CARD_BOARD = "adbazaar"
TABLE_BOARD_HOST = "https://www.vacancynet.example"
CARD_BOARD_HOST = "https://adbazaar.example"
TABLE_BOARD_LISTING_PATH = "/applicant/vacancybyfunctionalarea.jsp"
CARD_BOARD_LISTING_PATH = "/en/jobs"

# Functional areas of the table board inside the crawl scope, in crawl order:
# IT software, IT hardware/networks, engineering, banking/finance, marketing.
FUNCTIONAL_AREAS = ["1", "2", "15", "7", "18"]

# Card board categories inside the crawl scope, in crawl order.
CATEGORIES = ["it-web-development", "accounting-finance", "marketing", "engineering", "sales"]

# Pages fetched per card-board category and run.
MAX_PAGES = 3

# Title abbreviations, in the order they are expanded. The first five may
# carry a trailing dot ("Sr.", "Mgr."); the last two never do.
DOTTED_ABBREVIATIONS = [
    ("sr", "senior"),
    ("jr", "junior"),
    ("mgr", "manager"),
    ("eng", "engineer"),
    ("dev", "developer"),
]
PLAIN_ABBREVIATIONS = [
    ("sw", "software"),
    ("qa", "quality assurance"),
]

# Words that mark an urgency tail after a hyphen or en dash ("- URGENT").
URGENCY_WORDS = ["urgent", "immediate", "asap"]

# Legal-form patterns removed from employer names, in order. Written with
# placeholders: {S} white space, {L} / {R} word edges (see functions.text).
COMPANY_LEGAL_FORMS = [
    r"{S}*\(pvt\){S}*ltd{R}\.?",
    r"{S}*{L}pvt\.?{S}*ltd{R}\.?",
    r"{S}*{L}private{S}*limited{R}",
    r"{S}*{L}plc{R}\.?",
    r"{S}*{L}inc{R}\.?",
    r"{S}*{L}limited{R}",
    r"{S}*{L}ltd{R}\.?",
]

# Location keywords and the district each one names, in the order they are
# tried; the first keyword found anywhere in the location wins.
DISTRICT_KEYWORDS = [
    ("colombo", "Colombo"),
    ("gampaha", "Gampaha"),
    ("kandy", "Kandy"),
    ("galle", "Galle"),
    ("jaffna", "Jaffna"),
    ("kurunegala", "Kurunegala"),
    ("batticaloa", "Batticaloa"),
    ("anuradhapura", "Anuradhapura"),
    ("ratnapura", "Ratnapura"),
    ("badulla", "Badulla"),
    ("matara", "Matara"),
    ("trincomalee", "Trincomalee"),
    ("kalutara", "Kalutara"),
    ("negombo", "Gampaha"),
    ("wattala", "Gampaha"),
    ("nugegoda", "Colombo"),
    ("dehiwala", "Colombo"),
    ("mount lavinia", "Colombo"),
]
UNKNOWN_DISTRICT = "Unknown"

# Skill taxonomy: skill name and the aliases that name it in a title.
SKILL_TAXONOMY = {
    # languages
    "python": ["python", "python3", "py"],
    "java": ["java", "j2ee", "jdk"],
    "javascript": ["javascript", "js", "es6", "ecmascript"],
    "typescript": ["typescript", "ts"],
    "csharp": ["c#", "csharp", ".net", "dotnet"],
    "php": ["php", "laravel", "symfony"],
    "golang": ["golang", "go lang"],
    "rust": ["rust", "rustlang"],
    "scala": ["scala"],
    # frontend
    "react": ["react", "reactjs", "react.js"],
    "angular": ["angular", "angularjs"],
    "vue": ["vue", "vuejs", "vue.js"],
    "html": ["html", "html5"],
    "css": ["css", "css3", "sass", "scss"],
    # backend
    "nodejs": ["nodejs", "node.js", "node"],
    "django": ["django"],
    "flask": ["flask"],
    "spring": ["spring", "springboot", "spring boot"],
    "fastapi": ["fastapi"],
    # data
    "sql": ["sql", "mysql", "postgresql", "postgres", "mssql"],
    "nosql": ["mongodb", "nosql", "cassandra", "dynamodb"],
    "spark": ["spark", "pyspark", "apache spark"],
    "hadoop": ["hadoop", "hdfs", "hive"],
    "kafka": ["kafka", "apache kafka"],
    "airflow": ["airflow", "apache airflow"],
    "etl": ["etl", "data pipeline", "data engineering"],
    # cloud
    "aws": ["aws", "amazon web services", "ec2", "s3", "lambda"],
    "azure": ["azure", "microsoft azure"],
    "gcp": ["gcp", "google cloud", "bigquery"],
    # devops
    "docker": ["docker", "containerization"],
    "kubernetes": ["kubernetes", "k8s"],
    "jenkins": ["jenkins", "ci/cd", "cicd"],
    "terraform": ["terraform", "iac"],
    "git": ["git", "github", "gitlab", "bitbucket"],
    # other
    "agile": ["agile", "scrum", "kanban"],
    "linux": ["linux", "unix", "ubuntu", "centos"],
    "api": ["api", "rest", "restful", "graphql"],
    "machine_learning": ["machine learning", "ml", "ai", "deep learning"],
}

# Serving limits: page sizes and list lengths accepted by the lookups.
MAX_PER_PAGE = 100
DEFAULT_PER_PAGE = 20
MAX_TRENDING = 50
DEFAULT_TRENDING = 20
TREND_WEEKS = 12
RECENT_DAYS = 30
FRESHNESS_DAYS = 7
