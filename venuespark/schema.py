"""Column names and labels of the tables the jobs read and write."""

# Registry columns in dump order, and the dump's own label for each, same order.
REGISTRY_COLUMNS = [
    "venue_id", "service_name", "service_id", "authority_code", "licence_date",
    "licence_cancel_date", "status_code", "status", "detail_status_code", "detail_status",
    "closed_date", "suspend_start", "suspend_end", "reopen_date", "phone",
    "site_area", "postal_code", "address", "road_address", "road_postal_code",
    "name", "modified_at", "update_kind", "updated_at", "category",
    "x", "y", "sanitation_kind", "facility_size", "homepage",
]
REGISTRY_LABELS = [
    "관리번호", "개방서비스명", "개방서비스아이디", "개방자치단체코드", "인허가일자",
    "인허가취소일자", "영업상태구분코드", "영업상태명", "상세영업상태코드", "상세영업상태명",
    "폐업일자", "휴업시작일자", "휴업종료일자", "재개업일자", "소재지전화",
    "소재지면적", "소재지우편번호", "소재지전체주소", "도로명전체주소", "도로명우편번호",
    "사업장명", "최종수정시점", "데이터갱신구분", "데이터갱신일자", "업태구분명",
    "좌표정보(X)", "좌표정보(Y)", "위생업태명", "시설총규모", "홈페이지",
]
LABEL_TO_COLUMN = dict(zip(REGISTRY_LABELS, REGISTRY_COLUMNS))

# The ingested registry: x and y replaced in place by WGS84 lat and lon.
INGESTED_COLUMNS = [("lat" if c == "x" else "lon" if c == "y" else c) for c in REGISTRY_COLUMNS]

# The venue catalogue's 14 columns, in order.
CATALOG_COLUMNS = [
    "venue_id", "status_code", "status", "phone", "site_area", "address", "road_address",
    "name", "modified_at", "category", "lat", "lon", "facility_size", "homepage",
]

# Defaults that select the catalogue: open coffee shops in two provinces.
COFFEE_SHOP = "커피숍"
OPEN_STATUS = "영업/정상"
DEFAULT_PROVINCES = ("경기도", "충청북도")

# The rating every like carries.
LIKE_RATING = 10.0
