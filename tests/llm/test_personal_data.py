"""Numbers next to each other. All numbers are made up for the tests."""

from roadlens.llm import personal_data


def test_a_number_beside_an_address_is_found(spark):
    texts = [f"call +1 ({200 + k}) 555-{1000 + k} from 10.0.{k}.7 now" for k in range(60)]
    model = personal_data.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    text = "+1 (226) 555-4081 190.137.223.204 (212) 555-7788"
    fixed, spans = personal_data.all_spans(text, model)
    assert [(k, text[a:b]) for k, a, b in fixed] == [("ip", "190.137.223.204")]
    assert [(k, text[a:b]) for k, a, b in spans] == [("phone", "+1 (226) 555-4081"), ("ip", "190.137.223.204"), ("phone", "(212) 555-7788")]


def test_parts_between_spans():
    spans = [("ip", 2, 5), ("card", 4, 8), ("phone", 12, 20)]
    assert list(personal_data.parts_between(0, 15, spans)) == [(0, 2), (8, 12)]
    assert list(personal_data.parts_between(8, 12, spans)) == [(8, 12)] and not list(personal_data.parts_between(2, 8, spans))
