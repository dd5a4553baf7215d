"""Schema of the hourly LTE cell export."""

from typing import NamedTuple


class ExportColumn(NamedTuple):
    name: str
    type: str
    header: str


# The 67 columns in file order: table column name, data type, and field name in CSV headers and messages.
EXPORT_COLUMNS = tuple(
    ExportColumn(*column)
    for column in (
        ("report_time", "string", "Time"),
        ("enodeb_name", "string", "eNodeB Name"),
        ("frequency_band", "string", "Frequency band"),
        ("duplex_mode", "string", "Cell FDD TDD Indication"),
        ("cell_name", "string", "Cell Name"),
        ("dl_earfcn", "int", "Downlink EARFCN"),
        ("dl_bandwidth", "int", "Downlink bandwidth"),
        ("txrx_mode", "string", "LTECell Tx and Rx Mode"),
        ("local_cell_id", "int", "LocalCell Id"),
        ("enodeb_function", "string", "eNodeB Function Name"),
        ("latitude", "double", "Latitude"),
        ("longitude", "double", "Longitude"),
        ("integrity", "string", "Integrity"),
        (
            "dl_user_kbps",
            "double",
            "FT_AVE 4G/LTE DL USER THRPUT without Last TTI(ALL) (KBPS)(kbit/s)",
        ),
        ("rrc_users", "int", "FT_AVERAGE NB OF USERS (UEs RRC CONNECTED)"),
        ("prb_load_dl", "double", "FT_PHYSICAL RESOURCE BLOCKS LOAD DL(%)"),
        ("prb_load_ul", "double", "FT_PHYSICAL RESOURCE BLOCKS LOAD UL"),
        ("dl_gb", "double", "FT_4G/LTE DL TRAFFIC VOLUME (GBYTES)"),
        ("total_gb", "double", "FT_4G/LTE DL&UL TRAFFIC VOLUME (GBYTES)"),
        ("ul_gb", "double", "FT_4G/LTE UL TRAFFIC VOLUME (GBYTES)"),
        ("congested_rate", "double", "FT_4G/LTE CONGESTED CELLS RATE"),
        ("call_setup_sr", "double", "FT_4G/LTE CALL SETUP SUCCESS RATE"),
        ("avg_cqi", "double", "FT_4G/LTE AVERAGE REPORTED CQI"),
        ("paging_discard_rate", "double", "FT_4G/LTE PAGING DISCARD RATE"),
        ("dl_delay_ms", "double", "FT_4G/LTE RADIO DOWNLINK DELAY(ms)"),
        ("volte_gb", "double", "FT_4G/LTE VOLTE TRAFFIC VOLUME (GBYTES)"),
        (
            "dl_user_all_kbps",
            "double",
            "FT_AVE 4G/LTE DL USER THRPUT (ALL) (KBPS)(kB/s)",
        ),
        ("dl_cell_kbps", "double", "FT_AVE 4G/LTE DL THRPUT (ALL) (KBITS/SEC)"),
        ("ca_users", "int", "FT_AVERAGE NB OF CA UEs RRC CONNECTED(number)"),
        ("queued_dl", "int", "FT_AVERAGE NUMBER OF UE QUEUED DL"),
        ("queued_ul", "int", "FT_AVERAGE NUMBER OF UE QUEUED UL"),
        ("s1_sr", "double", "FT_S1 SUCCESS RATE"),
        ("ul_interference", "double", "FT_UL_Interference"),
        ("erab_per_ue", "double", "Average Nb of e-RAB per UE"),
        ("prb_per_ue", "double", "Average Nb of PRB used per Ue"),
        ("prb_for_srb", "double", "Average Nb of Used PRB for SRB"),
        (
            "scheduled_dl",
            "int",
            "FT_AVERAGE NUMBER OF UE SCHEDULED PER ACTIVE TTI DL (FDD)(number)",
        ),
        (
            "scheduled_ul",
            "int",
            "FT_AVERAGE NUMBER OF UE SCHEDULED PER ACTIVE TTI UL (TDD)",
        ),
        ("csfb_sr", "double", "FT_CS FALLBACK SUCCESS RATE (4G SIDE ONLY)"),
        ("csfb_wcdma_ratio", "double", "FT_CS FALLBACK TO WCDMA RATIO"),
        ("erab_sr", "double", "FT_ERAB SETUP SUCCESS RATE"),
        ("erab_sr_all", "double", "FT_ERAB SETUP SUCCESS RATE (ALL)(%)"),
        ("erab_sr_init", "double", "FT_ERAB SETUP SUCCESS RATE (init)"),
        ("rrc_sr", "double", "FT_RRC SUCCESS RATE"),
        ("erab_fail", "int", "Nb e-RAB Setup Fail"),
        ("ho_fail_geran", "int", "Nb HO fail to GERAN"),
        ("ho_fail_utra", "int", "Nb HO fail to UTRA FDD"),
        ("init_erab_fail", "int", "Nb initial e-RAB Setup Fail"),
        ("init_erab_succ", "int", "Nb initial e-RAB Setup Succ"),
        ("init_erab_sr", "double", "Nb initial e-RAB Sucess rate(%)"),
        ("s1_ho_fail", "int", "Nb of HO over S1 for e-RAB Fail"),
        ("s1_ho_req", "int", "Nb of HO over S1 for e-RAB Req"),
        ("s1_ho_succ", "int", "Nb of HO over S1 for e-RAB Succ"),
        ("x2_ho_fail", "int", "Nb of HO over X2 for e-RAB Fail"),
        ("x2_ho_succ", "int", "Nb of HO over X2 for e-RAB Succ"),
        ("rrc_releases", "int", "Nb of RRC connection release"),
        ("s1_add_erab_fail", "int", "Nb S1 Add e-RAB Setup fail"),
        ("rrc_emergency_sr", "double", "RRC Emergency SR"),
        ("rrc_priority_sr", "double", "RRC High Priority SR(%)"),
        ("rrc_moc_sr", "double", "RRC MOC SR(%)"),
        ("rrc_mtc_sr", "double", "RRC MTC SR(%)"),
        ("rrc_succ_pct", "double", "RRC Succ rate(%)"),
        ("csfb_fail_rate", "double", "CSFB failure rate(%)"),
        ("erab_congestion_rate", "double", "E-RAB Resource Congestion Rate(%)"),
        ("rrc_congestion_rate", "double", "RRC Resource Congestion Rate(%)"),
        ("avg_ta", "double", "Average TA"),
        ("ul_user_kbps", "double", "AVE 4G/LTE UL USER THRPUT without Last TTI (Kbps)"),
    )
)

EXPORT_SCHEMA = ", ".join(f"{column.name} {column.type}" for column in EXPORT_COLUMNS)
# The first 13 columns are cell attributes; the rest are measures.
MEASURES = tuple(column.name for column in EXPORT_COLUMNS[13:])
HEADERS = {column.name: column.header for column in EXPORT_COLUMNS}
