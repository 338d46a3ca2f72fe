"""Literal vocabulary of the notice data.

These strings are data: they must match the source text exactly (code-point,
case-sensitive substrings). Operators take them as parameters with these
values as defaults.
"""

# The 25 source fields of a notice record, in landing order.
SOURCE_FIELDS = (
    "desertionNo", "filename", "happenDt", "happenPlace", "kindNm", "colorNm",
    "age", "weight", "noticeNo", "noticeSdt", "noticeEdt", "popfile",
    "processState", "sexCd", "neuterYn", "specialMark", "careNm", "careTel",
    "careAddr", "orgNm", "chargeNm", "officetel", "careRegNo", "happenYear",
    "upKindNm",
)

# Collection bookkeeping columns of the raw landing table; their order is the
# arrival order of records.
ARRIVAL_ORDER = ("load_id", "fetch_year", "page_no", "item_no")

# Outcome words searched in processState: adoption, euthanasia, returned to
# owner, natural death; plus "in care" and "closed" (any final outcome).
ADOPTION = "입양"
EUTHANASIA = "안락사"
RETURNED = "반환"
NATURAL_DEATH = "자연사"
IN_CARE = "보호중"
CLOSED = "종료"

# Mixed-breed marker searched in kindNm.
MIXED_MARKER = "믹스"

# Trait rules for specialMark, in priority order: the first class with any
# matching keyword wins; otherwise DEFAULT_TRAIT.
TRAIT_RULES = (
    ("Behavioral_Issue", ("사나움", "입질", "경계", "짖음")),
    ("Medical_Issue", ("피부병", "골절", "외상", "질병")),
    ("Socialized", ("온순", "애교", "친화", "사람좋아")),
)
DEFAULT_TRAIT = "Normal_Status"

# Defaults filled into NULL source values before cleaning: age "0",
# processState "unknown", specialMark "ordinary".
NULL_DEFAULTS = {"age": "0", "processState": "알 수 없음", "specialMark": "일반"}

# Age bands on calculated_age, upper bounds inclusive; the last label takes the rest.
AGE_BANDS = ((2, "Baby(0-2)"), (7, "Adult(3-7)"))
AGE_BAND_REST = "Senior(8+)"

# Notice-length zones on stay_days around the ten-day legal notice period.
DURATION_ZONES = ((10, "01_Within_Legal_Period(0-10d)"), (20, "02_Critical_Zone(11-20d)"))
DURATION_ZONE_REST = "03_Long_Term_Overdue(>20d)"

# Body-weight bands on cleaned_weight in kg: lower bound inclusive.
WEIGHT_BANDS = ((5.0, "0-5kg"), (10.0, "5-10kg"), (20.0, "10-20kg"))
WEIGHT_BAND_REST = "20kg+"
WEIGHT_BAND_UNKNOWN = "unknown"

# The collector's page limit per requested range.
MAX_PAGES = 100
