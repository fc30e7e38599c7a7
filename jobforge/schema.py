"""Declared schemas of the input tables and the curated store, plus field key lists.

Input tables are always read with these schemas (never inferred), so a file
with drifting types fails loudly instead of silently changing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

CAPTURES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("mime", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("is_base64", T.BooleanType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

DETAIL_PAGES = T.StructType([
    T.StructField("job_url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

SKILL_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

SEARCH_TERMS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
])

MONEY = T.DecimalType(10, 2)

# The 18 posting columns, in store order.
POSTING_FIELDS = [
    ("title", T.StringType()), ("company", T.StringType()), ("salary", T.StringType()),
    ("salary_min", MONEY), ("salary_max", MONEY), ("salary_avg", MONEY),
    ("location", T.StringType()), ("experience", T.StringType()), ("education", T.StringType()),
    ("industry", T.StringType()), ("job_type", T.StringType()), ("company_nature", T.StringType()),
    ("company_size", T.StringType()), ("job_url", T.StringType()), ("skills", T.StringType()),
    ("source", T.StringType()), ("company_logo", T.StringType()), ("crawl_date", T.TimestampType()),
]
POSTING_COLUMNS = [name for name, _ in POSTING_FIELDS]

JOBS = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(n, t) for n, t in POSTING_FIELDS]
    + [
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
_ARCHIVED = ["id", "title", "company", "salary", "salary_min", "salary_max", "salary_avg", "location", "experience",
             "education", "company_size", "skills"]
JOBS_ARCHIVE = T.StructType([JOBS[c] for c in _ARCHIVED]
                            + [T.StructField("description", T.StringType()), JOBS["created_at"]])

JOBS_COLUMNS = [f.name for f in JOBS.fields]

# Store column limits: (columns, max characters).
TEXT_LIMITS = [
    (("title", "company"), 100),
    (("salary", "location", "experience", "education", "industry", "job_type",
      "company_nature", "company_size", "source"), 50),
    (("job_url", "company_logo"), 255),
]

TABLE_SCHEMAS = {
    "captures": CAPTURES,
    "search_pages": SEARCH_PAGES,
    "detail_pages": DETAIL_PAGES,
    "skill_files": SKILL_FILES,
    "search_terms": SEARCH_TERMS,
    "jobs_archive": JOBS_ARCHIVE,
    "jobs": JOBS,
}

# Board A card fields: candidate keys under card.job (j) or card.comp (c), in probe order.
A_JOB_KEYS = {
    "title": ["title", "jobName"],
    "salary": ["salary", "salaryDesc", "salaryRange"],
    "location": ["dq", "city", "workPlace", "workCity"],
    "experience": ["requireWorkYears", "workYear", "workYearDesc"],
    "education": ["requireEduLevel", "eduLevel", "education"],
    "job_type": ["jobType", "jobKind", "workType"],
}
A_COMP_KEYS = {
    "company": ["compName", "name"],
    "industry": ["compIndustry", "industry", "industryName"],
    "company_nature": ["compKind", "compType", "compNature", "compProperty", "compStage"],
    "company_size": ["compScale", "scale", "compSize"],
    "company_logo": ["compLogo", "logo", "logoUrl", "compLogoUrl"],
}
A_URL_KEYS = ["jobUrl", "jobLink", "link", "detailUrl"]
A_ID_KEYS = ["jobId", "job_id", "id"]
A_SKILL_KEYS = ["skills", "skill", "labels", "tagList", "keyLabels", "keySkills"]

# Board B object fields; "x.y" is key y inside the child object x.
B_KEYS = {
    "job_url": ["positionURL", "positionUrl", "jobUrl", "detailUrl", "positionDetailUrl",
                "job.positionURL", "job.positionUrl", "job.jobUrl"],
    "title": ["name", "positionName", "jobName", "title", "job.name", "job.positionName", "job.title"],
    "company": ["companyName", "company.name", "company.companyName", "comp.name", "comp.compName"],
    "salary": ["salary60", "salary", "salaryDesc", "salaryReal", "job.salary"],
    "location": ["workingCity", "cityName", "city", "cityDistrict", "workCity", "job.cityName"],
    "experience": ["workingExp", "workExp", "experience", "job.workingExp"],
    "education": ["education", "eduLevel", "job.education"],
    "industry": ["industryName", "company.industryName", "comp.compIndustry"],
    "job_type": ["jobType", "positionType", "job.jobType"],
    "company_nature": ["companyType", "companyNature", "company.typeName"],
    "company_size": ["companySize", "company.sizeName", "comp.compScale"],
    "company_logo": ["companyLogo", "logo", "logoUrl", "company.logo", "company.logoUrl", "comp.compLogo"],
    "description": ["jobSummary", "jobDescription", "positionDetail", "description",
                    "job.jobSummary", "job.description"],
}
B_SKILL_KEYS = ["skills", "skillLabel", "skillLabels", "jobSkillTags", "welfareTag",
                "job.skills", "job.skillLabels"]
B_RECORD_FIELDS = ["title", "company", "salary", "location", "experience", "education", "industry",
                   "job_type", "company_nature", "company_size", "job_url"]
B_RAW_COLUMNS = ["run_id", "page_no", "extractor", "ord"] + B_RECORD_FIELDS + [
    "skills_list", "description", "source", "company_logo"]

# Boards, as the data names them.
BOARD_A = "board_a"
BOARD_B = "board_b"

# Board A endpoints and hosts.
A_SEARCH_API = "https://api.board-a.example/api/search/job-cards"
A_JOB_URL_PREFIX = "https://www.board-a.example/job/"
A_BLOCKED_ASSET = "static.boarda-cdn.example/web/v6/js"
A_BACKFILL_PREFIX = "https://www.board-a.example/"

# Board B host token and default logo image host.
B_HOST_TOKEN = "board-b"
B_LOGO_HOST = "https://img01.board-b.example/"
B_ANCHOR_SELECTORS = ["jobs.board-b.example", "job_detail", "/job/"]

RESPONSE_METHOD = "Network.responseReceived"
