"""Test that records are routed to their destinations through relays with a subquadratic message count."""

import numpy as np

from zonemeter.llm.post import MESSAGE_SCHEMA, Parcel, MessageRouter


def count_all_to_all_messages(spark, num_nodes):
    router = MessageRouter(num_nodes, 2, np.int64, fan_out=4)

    def send_to_all(batches):
        for sender in (
            node_id for batch in batches for node_id in batch["id"].to_pylist()
        ):
            destinations = np.arange(num_nodes)[::-1]
            messages = router.messages(
                Parcel.of(
                    sender,
                    destinations,
                    np.stack([np.full(num_nodes, sender), destinations]),
                )
            )
            assert len(messages) <= router.fan_out
            yield messages

    messages = (
        router.delivered(spark.range(num_nodes).mapInArrow(send_to_all, MESSAGE_SCHEMA))
        .toArrow()
        .to_pylist()
    )
    actual = [
        (message["to"], *record)
        for message in messages
        for record in router.opened([message]).records.T.tolist()
    ]
    assert sorted(actual) == [
        (destination, sender, destination)
        for destination in range(num_nodes)
        for sender in range(num_nodes)
    ]
    return len(messages)


def test_delivered_message_count_scales_linearly_with_node_count(spark):
    small_count, large_count = (
        count_all_to_all_messages(spark, num_nodes) for num_nodes in (40, 200)
    )
    assert small_count <= 4 * 40 and large_count <= 4 * 200


def test_responses_are_returned_in_request_order():
    router = MessageRouter(7, 1, np.int64)
    destinations = np.random.default_rng(0).integers(7, size=100)
    requests = router.messages(
        Parcel.of(1 << 40, destinations, np.arange(100)[None])
    ).to_pylist()
    decoded_requests = [router.opened([message]) for message in reversed(requests)]
    responses = [
        message
        for request in decoded_requests
        for message in router.messages(request.answered(-request.records)).to_pylist()
    ]
    assert {message["to"] for message in responses} == {1 << 40}
    assert router.opened(responses).in_order_of(destinations).tolist() == [
        list(range(0, -100, -1))
    ]
