"""Fixed word lists and lookup tables of the cleaning rules.

All literals are Vietnamese text in Unicode NFC, as typed by the shop staff.
"""

# Organisation prefixes: a name starting with one of these (ignoring case)
# is left exactly as typed by proper_case.
KEEP_AS_IS_PREFIXES = (
    "Công ty",
    "Doanh nghiệp",
    "Tập đoàn",
    "Chi nhánh",
    "Trung tâm",
    "Cửa hàng",
)

# Abbreviations written in upper case by proper_case when they form a whole word.
UPPER_CASE_WORDS = ("TNHH", "CP", "CTY", "MTV", "VN", "TP")

# Substrings in a partner name that mark a business (B2B) customer.
BUSINESS_NAME_KEYWORDS = (
    "Công ty",
    "CTY",
    "TNHH",
    "Cổ phần",
    "Doanh nghiệp",
    "Shop",
    "May mặc",
    "Fashion",
)

# Administrative ward prefixes, lower case, in the order they are stripped
# when grouping ward spellings.
WARD_PREFIXES = ("phường ", "xã ", "thị trấn ")

# Ward prefixes a canonical spelling must start with (compared ignoring case).
CANONICAL_WARD_PREFIXES = ("Phường ", "Xã ", "Thị trấn ")

REGION_NORTH = "Miền Bắc"
REGION_CENTRE = "Miền Trung"
REGION_SOUTH = "Miền Nam"
REGION_OTHER = "Khác"

# Provinces and cities of each region, full official names with their prefix.
REGION_PROVINCES = {
    REGION_NORTH: (
        "Thành Phố Hà Nội", "Thành Phố Hải Phòng", "Tỉnh Tuyên Quang", "Tỉnh Lào Cai", "Tỉnh Lai Châu",
        "Tỉnh Điện Biên", "Tỉnh Sơn La", "Tỉnh Lạng Sơn", "Tỉnh Cao Bằng", "Tỉnh Phú Thọ",
        "Tỉnh Quảng Ninh", "Tỉnh Bắc Ninh", "Tỉnh Hưng Yên", "Tỉnh Ninh Bình", "Tỉnh Thái Nguyên",
    ),
    REGION_CENTRE: (
        "Thành Phố Đà Nẵng", "Tỉnh Thừa Thiên Huế", "Tỉnh Gia Lai", "Tỉnh Quảng Ngãi", "Tỉnh Quảng Trị",
        "Tỉnh Nghệ An", "Tỉnh Khánh Hòa", "Tỉnh Bình Định", "Tỉnh Thanh Hóa", "Tỉnh Hà Tĩnh",
        "Tỉnh Đắk Lắk", "Tỉnh Lâm Đồng",
    ),
    REGION_SOUTH: (
        "Thành Phố Hồ Chí Minh", "Thành Phố Cần Thơ", "Tỉnh Đồng Nai", "Tỉnh Tây Ninh", "Tỉnh Vĩnh Long",
        "Tỉnh Đồng Tháp", "Tỉnh Cà Mau", "Tỉnh An Giang",
    ),
}

# Spending bands (Vietnamese dong): label and inclusive upper bound; the
# first band is open below its bound, the last has no bound.
BAND_UNDER_500K = "<500k"
BAND_500K_1M = "500k - 1tr"
BAND_1M_5M = "1tr - 5tr"
BAND_OVER_5M = ">5tr"
SPENDING_BANDS = (BAND_UNDER_500K, BAND_500K_1M, BAND_1M_5M, BAND_OVER_5M)

# Age groups, youngest first.
AGE_GROUPS = ("<18", "18-24", "25-34", "35-44", "45-54", "55-64", "65+")
AGE_UNKNOWN = "Unknown"

# Gender codes that are valid.
VALID_GENDERS = (0, 1)

# Plausible age range for a customer birthday.
MIN_AGE = 12
MAX_AGE = 60
