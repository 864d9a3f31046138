"""Run the producer and consumer concurrently to ingest raw responses through the topic into the user table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.producer import Producer
from rosterflow.streaming.runtime import AVAILABLE_NOW, Pace, StreamRunner


@dataclass(frozen=True)
class IngestPipeline:
    """Connects a producer to a consumer via the producer's topic. Each has its own directory under ``checkpoints``."""

    producer: Producer
    consumer: Consumer
    checkpoints: str
    consume_every: str = "500 milliseconds"

    def run(self, responses: DataFrame, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
        """Ingest a stream of responses, and return the user table once the last message is stored.

        If either query fails, the other is stopped and the error is raised.
        """
        self.consumer.table.ensure()
        runner = StreamRunner(f"{self.checkpoints}/consumer", Pace(self.consume_every))
        with runner.started(
            self.producer.topic.stream(), self.consumer.write
        ) as consumer_query:
            with self.producer.started(
                responses, self._producer_runner(trigger)
            ) as producer_query:
                while not producer_query.awaitTermination(timeout=1):
                    if error := consumer_query.exception():
                        raise error
            consumer_query.processAllAvailable()
        return self.consumer.table.read()

    def produce(self, responses: DataFrame, trigger: Pace = AVAILABLE_NOW) -> None:
        """Run only the producer, resuming from its checkpoint."""
        with self.producer.started(
            responses, self._producer_runner(trigger)
        ) as producer_query:
            producer_query.awaitTermination()

    def _producer_runner(self, trigger: Pace) -> StreamRunner:
        return StreamRunner(f"{self.checkpoints}/producer", trigger)
