from topicloom.cli import main

main()
