"""Builders for measurement XML documents. All documents are synthetic test data."""

NAMESPACE = "http://www.3gpp.org/ftp/specs/archive/32_series/32.435#measCollec"
BEGIN_TIME = "2025-03-09T10:00:00+01:00"
JOB = '<job jobId="j1"/>'
GRAN_PERIOD_XML = '<granPeriod duration="PT900S" endTime="2025-03-09T10:15:00+01:00"/>'
MEAS_TYPES_XML = (
    '<measType p="1">Rrc.Setup.Att</measType><measType p="2">Rrc.Setup.Succ</measType>'
)


def make_meas_value(
    results: str = '<r p="1">12</r><r p="2">9.5</r>', ldn: str | None = "eNB=77,Cell=3"
) -> str:
    attribute = "" if ldn is None else f' measObjLdn="{ldn}"'
    return f"<measValue{attribute}>{results}</measValue>"


def block(
    objects: str = make_meas_value(),
    types: str = MEAS_TYPES_XML,
    job: str = JOB,
    period: str = GRAN_PERIOD_XML,
) -> str:
    return f'<measInfo measInfoId="A">{job}{period}{types}{objects}</measInfo>'


def make_meas_data(
    blocks: str = block(), element: str = '<managedElement localDn="ME=1"/>'
) -> str:
    return f"<measData>{element}{blocks}</measData>"


def document(
    sections: str = make_meas_data(),
    begin: str = BEGIN_TIME,
    header: str | None = None,
    namespace: str = NAMESPACE,
) -> str:
    header = (
        f'<fileHeader><measCollec beginTime="{begin}"/></fileHeader>'
        if header is None
        else header
    )
    footer = '<fileFooter><measCollec beginTime="1999-01-01T00:00:00Z"/></fileFooter>'
    return f'<measCollecFile xmlns="{namespace}">{header}{sections}{footer}</measCollecFile>'


def make_single_block_document(**block_kwargs: str) -> str:
    return document(make_meas_data(block(**block_kwargs)))
